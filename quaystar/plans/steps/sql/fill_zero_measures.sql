SELECT idviagem,
       coalesce(num_contentores, 0) AS num_contentores,
       coalesce(peso_total_contentores_kg, 0)::DECIMAL(12, 3) AS peso_total_contentores_kg,
       coalesce(receita_taxas_eur, 0)::DECIMAL(12, 2) AS receita_taxas_eur,
       coalesce(teu_total, 0) AS teu_total,
       coalesce(duracao_viagem_horas, 0)::DECIMAL(10, 2) AS duracao_viagem_horas
FROM f_viagem
