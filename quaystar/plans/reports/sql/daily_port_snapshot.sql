WITH spans AS (
    SELECT p.datacompleta AS departed, c.datacompleta AS arrived, num_contentores, receita_taxas_eur
    FROM f_viagem
    JOIN d_tempo p ON d_tempo_partida = p.idtempo
    JOIN d_tempo c ON d_tempo_chegada = c.idtempo
    WHERE c.datacompleta >= p.datacompleta
), days AS (
    SELECT unnest(generate_series(min(departed), max(arrived), INTERVAL 1 DAY))::DATE AS today FROM spans
)
SELECT today AS snapshot_date,
       count(*) FILTER (departed = today) AS departures,
       count(*) FILTER (arrived = today) AS arrivals,
       count(*) FILTER (arrived > today) AS at_sea,
       coalesce(sum(num_contentores) FILTER (arrived > today), 0)::BIGINT AS containers_at_sea,
       coalesce(sum(receita_taxas_eur) FILTER (arrived = today), 0)::DECIMAL(22, 2) AS revenue_eur,
       coalesce(sum(receita_taxas_eur) FILTER (arrived <= today), 0)::DECIMAL(22, 2) AS revenue_30_days_eur
FROM days
LEFT JOIN spans ON departed <= today AND arrived > today - 30
GROUP BY today
