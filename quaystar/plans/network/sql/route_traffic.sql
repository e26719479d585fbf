-- uses: voyage_totals
SELECT localizacao_idlocalizacao AS id_origem, localizacao_idlocalizacao1 AS id_destino, count(*) AS voyages,
       sum(num_contentores)::BIGINT AS containers, sum(peso_total_contentores_kg)::DECIMAL(22, 3) AS weight_kg,
       sum(receita_taxas_eur)::DECIMAL(22, 2) AS revenue_eur,
       avg(epoch(datachegada - datapartida) / 3600) FILTER (datachegada > datapartida) AS mean_hours
FROM viagem JOIN voyage_totals USING (idviagem)
WHERE status = 'concluida'
  AND localizacao_idlocalizacao IN (SELECT idlocalizacao FROM localizacao)
  AND localizacao_idlocalizacao1 IN (SELECT idlocalizacao FROM localizacao)
GROUP BY 1, 2
