-- uses: voyage_totals
SELECT v.idviagem, datapartida, datachegada,
       o.idlocalizacao AS id_origem, o.cidade AS cidade_origem, o.pais AS pais_origem,
       home.idlocalizacao AS id_destino, home.cidade AS cidade_destino, home.pais AS pais_destino,
       idbarco, nomebarco, tamanhobarco, paisbarco, tipobarco, capacidadeteu, nomeempresabarco,
       idcondutor, nomecondutor, idadecondutor, certificacao,
       num_contentores, peso_total_contentores_kg, receita_taxas_eur,
       coalesce(date_sub('hour', datapartida, datachegada), 0) AS duracao_viagem_horas
FROM (SELECT * FROM viagem WHERE status = 'concluida') v
JOIN (SELECT * FROM localizacao WHERE lower(cidade) = 'figfoz') home
    ON localizacao_idlocalizacao1 = home.idlocalizacao
JOIN localizacao o ON localizacao_idlocalizacao = o.idlocalizacao
JOIN barco ON barco_idbarco = idbarco
JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
JOIN condutor ON condutor_idcondutor = idcondutor
JOIN voyage_totals USING (idviagem)
