-- uses: voyage_feed_rejects
SELECT record_no,
       TRY_CAST(idviagem AS BIGINT) AS idviagem,
       try_strptime(datapartida, '%d/%m/%Y')::DATE AS datapartida,
       try_strptime(datachegada, '%d/%m/%Y')::DATE AS datachegada,
       TRY_CAST(round(TRY_CAST(replace(taxa, ',', '.') AS DECIMAL(32, 18)) * 0.86, 2) AS DECIMAL(12, 2))
           AS receita_taxas_eur,
       TRY_CAST(numerocontentores AS INTEGER) AS numerocontentores,
       TRY_CAST(replace(peso, ',', '.') AS DECIMAL(12, 3)) AS peso,
       TRY_CAST(capacidadeteu AS INTEGER) AS capacidadeteu,
       date_sub('hour', try_strptime(datapartida, '%d/%m/%Y'), try_strptime(datachegada, '%d/%m/%Y'))
           ::DECIMAL(10, 2) AS duracao_viagem_horas,
       coalesce(nomebarco, '') AS nomebarco,
       coalesce(tipobarco, '') AS tipobarco,
       coalesce(nomecondutor, '') AS nomecondutor,
       TRY_CAST(idadecondutor AS INTEGER) AS idadecondutor,
       coalesce(certificacao, '') AS certificacao,
       upper(regexp_replace(coalesce(sexo, ''), '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g')) AS sexo,
       coalesce(cidade_origem, '') AS cidade_origem,
       coalesce(pais_origem, '') AS pais_origem
FROM voyage_feed
ANTI JOIN voyage_feed_rejects USING (record_no)
