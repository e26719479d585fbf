-- uses: faultless_fields
SELECT record_no, idviagem::BIGINT AS idviagem, numerocontentores::INTEGER AS numerocontentores,
       capacidadeteu::INTEGER AS capacidadeteu, idadecondutor::INTEGER AS idadecondutor
FROM faultless_fields
