SELECT ano, pais,
       (row_number() OVER (PARTITION BY ano, pais ORDER BY receita_taxas_eur DESC, idviagem))::INTEGER AS position,
       idviagem, receita_taxas_eur, cidade, datacompleta AS data_chegada, nomebarco
FROM f_viagem
JOIN d_tempo ON d_tempo_chegada = idtempo
JOIN localizacao ON d_localizacao_idlocalizacao = idlocalizacao
LEFT JOIN barco ON d_barco_idbarco = idbarco
WHERE receita_taxas_eur IS NOT NULL
QUALIFY position <= 5
