-- uses: voyage_extract
SELECT * EXCLUDE (num_contentores, peso_total_contentores_kg, receita_taxas_eur, duracao_viagem_horas)
FROM voyage_extract
