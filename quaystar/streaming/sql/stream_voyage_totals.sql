-- uses: voyage_totals
SELECT idviagem, num_contentores, fee_rows, peso_total_contentores_kg, receita_taxas_eur
FROM voyage_totals
WHERE container_rows + fee_rows > 0
