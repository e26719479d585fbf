-- uses: voyage_feed_typed, stored_members
SELECT record_no,
       (SELECT min(member_id) FROM stored_members WHERE dimension = 'd_barco' AND natural_key = vessel)
           AS d_barco_idbarco,
       (SELECT min(member_id) FROM stored_members WHERE dimension = 'd_condutor' AND natural_key = skipper)
           AS d_condutor_idcondutor,
       (SELECT min(member_id) FROM stored_members WHERE dimension = 'd_localizacao' AND natural_key = origin)
           AS d_localizacao_idlocalizacao
FROM (
    SELECT record_no,
           lower(concat_ws(chr(31), rtrim(nomebarco, ' '), rtrim(tipobarco, ' '), capacidadeteu)) AS vessel,
           lower(concat_ws(chr(31), rtrim(nomecondutor, ' '), idadecondutor, rtrim(certificacao, ' '))) AS skipper,
           lower(concat_ws(chr(31), rtrim(cidade_origem, ' '), rtrim(pais_origem, ' '))) AS origin
    FROM voyage_feed_typed
)
