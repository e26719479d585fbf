-- uses: first_voyages, voyage_totals
SELECT *,
       (feed_departure IS DISTINCT FROM source_departure)::INTEGER
           + (feed_arrival IS DISTINCT FROM source_arrival)::INTEGER
           + (feed_containers <> source_containers)::INTEGER
           + (abs(feed_revenue_eur - source_revenue_eur) > 0.01)::INTEGER AS conflicts
FROM (
    SELECT idviagem, f.datapartida AS feed_departure, v.datapartida::DATE AS source_departure,
           f.datachegada AS feed_arrival, v.datachegada::DATE AS source_arrival,
           numerocontentores::BIGINT AS feed_containers, num_contentores AS source_containers,
           f.receita_taxas_eur AS feed_revenue_eur, t.receita_taxas_eur AS source_revenue_eur
    FROM first_voyages f
    JOIN viagem v USING (idviagem)
    JOIN voyage_totals t USING (idviagem)
)
WHERE conflicts > 0
