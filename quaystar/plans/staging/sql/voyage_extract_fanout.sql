-- uses: voyage_extract, voyage_totals
-- The pairs are really formed here, as an independent check of the job's multiplication.
SELECT idviagem, container_rows, fee_rows, num_contentores,
       peso_total_contentores_kg AS true_weight_kg, receita_taxas_eur AS true_revenue_eur,
       paired_weight::DECIMAL(38, 3) AS peso_total_contentores_kg,
       paired_revenue::DECIMAL(38, 2) AS receita_taxas_eur
FROM voyage_totals
JOIN (
    SELECT idviagem, sum(coalesce(pesocontentor, 0)) AS paired_weight, sum(coalesce(valor, 0)) AS paired_revenue
    FROM voyage_extract
    LEFT JOIN contentores ON idviagem = contentores.viagem_idviagem
    LEFT JOIN taxas ON idviagem = taxas.viagem_idviagem
    GROUP BY idviagem
) USING (idviagem)
