-- uses: voyage_extract
-- The extracted voyages that need no quarantine, as facts with their days.
SELECT idviagem, idbarco AS d_barco_idbarco, idcondutor AS d_condutor_idcondutor,
       id_origem AS d_localizacao_idlocalizacao,
       datapartida::DATE AS data_partida, datachegada::DATE AS data_chegada,
       TRY_CAST(receita_taxas_eur AS DECIMAL(12, 2)) AS receita_taxas_eur,
       num_contentores::INTEGER AS num_contentores,
       TRY_CAST(peso_total_contentores_kg AS DECIMAL(12, 3)) AS peso_total_contentores_kg,
       coalesce(capacidadeteu, 0) AS teu_total,
       duracao_viagem_horas::DECIMAL(10, 2) AS duracao_viagem_horas,
       NULL::INTEGER AS estado_mar, NULL::DECIMAL(10, 1) AS distancia_km
FROM voyage_extract e
WHERE datapartida IS NOT NULL AND datachegada IS NOT NULL
  AND abs(e.receita_taxas_eur) < 10000000000 AND abs(e.peso_total_contentores_kg) < 1000000000
  AND greatest(0, length(cidade_origem), length(pais_origem), length(nomebarco), length(tipobarco),
               length(paisbarco), length(nomeempresabarco), length(nomecondutor), length(certificacao)) <= 512
