SELECT ano,
       coalesce(sum(receita_taxas_eur) FILTER (estado_mar = 1), 0)::DECIMAL(22, 2) AS sea_1,
       coalesce(sum(receita_taxas_eur) FILTER (estado_mar = 2), 0)::DECIMAL(22, 2) AS sea_2,
       coalesce(sum(receita_taxas_eur) FILTER (estado_mar = 3), 0)::DECIMAL(22, 2) AS sea_3,
       coalesce(sum(receita_taxas_eur) FILTER (estado_mar = 4), 0)::DECIMAL(22, 2) AS sea_4,
       coalesce(sum(receita_taxas_eur) FILTER (estado_mar = 5), 0)::DECIMAL(22, 2) AS sea_5,
       coalesce(sum(receita_taxas_eur) FILTER (coalesce(estado_mar, 0) NOT BETWEEN 1 AND 5), 0)::DECIMAL(22, 2)
           AS sea_unknown,
       coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS total_eur
FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
GROUP BY ano
