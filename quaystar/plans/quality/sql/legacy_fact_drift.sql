WITH cargo AS (
    SELECT viagem_idviagem AS idviagem, count(*) AS container_rows, count(DISTINCT idcontentor) AS containers,
           sum(pesocontentor) AS weight
    FROM contentores GROUP BY 1
), fees AS (
    SELECT viagem_idviagem AS idviagem, count(*) AS fee_rows, sum(valor) AS revenue FROM taxas GROUP BY 1
)
SELECT idviagem,
       coalesce(containers, 0) - num_contentores AS containers_gained,
       (coalesce(weight, 0) - peso_total_contentores_kg)::DECIMAL(23, 3) AS weight_gained_kg,
       (coalesce(revenue, 0) - receita_taxas_eur)::DECIMAL(23, 2) AS revenue_gained_eur,
       CASE WHEN containers_gained = 0 AND coalesce(weight, 0) * coalesce(fee_rows, 1) = peso_total_contentores_kg
                 AND coalesce(revenue, 0) * coalesce(container_rows, 1) = receita_taxas_eur THEN 'inflated'
            WHEN containers_gained >= 0 AND weight_gained_kg >= 0 AND revenue_gained_eur >= 0 THEN 'late_bookings'
            ELSE 'unexplained'
       END AS cause
FROM legacy_facts JOIN viagem USING (idviagem) LEFT JOIN cargo USING (idviagem) LEFT JOIN fees USING (idviagem)
WHERE (containers_gained = 0 AND weight_gained_kg = 0 AND revenue_gained_eur = 0) IS NOT TRUE
