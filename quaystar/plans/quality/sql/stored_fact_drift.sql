-- uses: voyage_extract_fanout
SELECT idviagem,
       e.num_contentores - f.num_contentores AS containers_gained,
       (true_weight_kg - f.peso_total_contentores_kg)::DECIMAL(23, 3) AS weight_gained_kg,
       (true_revenue_eur - f.receita_taxas_eur)::DECIMAL(23, 2) AS revenue_gained_eur,
       CASE WHEN containers_gained = 0 AND e.peso_total_contentores_kg = f.peso_total_contentores_kg
                 AND e.receita_taxas_eur = f.receita_taxas_eur THEN 'inflated'
            WHEN containers_gained >= 0 AND weight_gained_kg >= 0 AND revenue_gained_eur >= 0 THEN 'late_bookings'
            ELSE 'unexplained'
       END AS cause
FROM voyage_extract_fanout e JOIN f_viagem f USING (idviagem)
WHERE (containers_gained = 0 AND weight_gained_kg = 0 AND revenue_gained_eur = 0) IS NOT TRUE
