-- All operational members with their natural key as one text, null if a part is, and their stored facts.
SELECT 'd_barco' AS dimension, idbarco AS member_id, nomebarco AS name,
       lower(rtrim(nomebarco, ' ')) || chr(31) || lower(rtrim(tipobarco, ' ')) || chr(31) || capacidadeteu
           AS natural_key,
       (SELECT count(*) FROM f_viagem WHERE d_barco_idbarco = idbarco) AS facts
FROM barco
UNION ALL
SELECT 'd_condutor', idcondutor, nomecondutor,
       lower(rtrim(nomecondutor, ' ')) || chr(31) || idadecondutor || chr(31) || lower(rtrim(certificacao, ' ')),
       (SELECT count(*) FROM f_viagem WHERE d_condutor_idcondutor = idcondutor)
FROM condutor
UNION ALL
SELECT 'd_localizacao', idlocalizacao, cidade, lower(rtrim(cidade, ' ')) || chr(31) || lower(rtrim(pais, ' ')),
       (SELECT count(*) FROM f_viagem WHERE d_localizacao_idlocalizacao = idlocalizacao)
FROM localizacao
