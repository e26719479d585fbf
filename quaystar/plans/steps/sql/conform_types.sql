-- uses: loadable_voyages
SELECT idviagem, num_contentores, peso_total_contentores_kg, receita_taxas_eur, teu_total, duracao_viagem_horas
FROM loadable_voyages
