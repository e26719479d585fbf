-- uses: first_voyages
-- The measures that the voyage feed gives each voyage.
SELECT idviagem, receita_taxas_eur, numerocontentores AS num_contentores, peso AS peso_total_contentores_kg,
       capacidadeteu AS teu_total, duracao_viagem_horas,
       NULL::INTEGER AS estado_mar, NULL::DECIMAL(10, 1) AS distancia_km
FROM first_voyages
