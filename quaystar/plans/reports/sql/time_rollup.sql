SELECT date_role, (5 - bit_count(grouping(ano, semestre, trimestre, mes, dia)))::INTEGER AS depth,
       ano, semestre, trimestre, mes, dia,
       count(*) AS voyages,
       coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
       coalesce(sum(num_contentores), 0)::BIGINT AS containers,
       coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
       coalesce(sum(teu_total), 0)::BIGINT AS teu,
       avg(duracao_viagem_horas)::DOUBLE AS mean_hours
FROM (
    SELECT 'departure' AS date_role, * FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
    UNION ALL
    SELECT 'arrival', * FROM f_viagem JOIN d_tempo ON d_tempo_chegada = idtempo
)
GROUP BY date_role, ROLLUP (ano, semestre, trimestre, mes, dia)
