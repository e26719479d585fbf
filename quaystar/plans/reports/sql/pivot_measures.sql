SELECT ano, measure,
       coalesce(sum(amount) FILTER (estado_mar = 1), 0)::BIGINT AS sea_1,
       coalesce(sum(amount) FILTER (estado_mar = 2), 0)::BIGINT AS sea_2,
       coalesce(sum(amount) FILTER (estado_mar = 3), 0)::BIGINT AS sea_3,
       coalesce(sum(amount) FILTER (estado_mar = 4), 0)::BIGINT AS sea_4,
       coalesce(sum(amount) FILTER (estado_mar = 5), 0)::BIGINT AS sea_5,
       coalesce(sum(amount) FILTER (coalesce(estado_mar, 0) NOT BETWEEN 1 AND 5), 0)::BIGINT AS sea_unknown
FROM (
    SELECT ano, estado_mar, unnest(['voyages', 'containers', 'teu']) AS measure,
           unnest([1, num_contentores, teu_total]) AS amount
    FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
)
GROUP BY ano, measure
