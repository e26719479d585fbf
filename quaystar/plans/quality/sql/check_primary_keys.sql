SELECT table_name, key_value, count(*) AS occurrences, if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem
FROM (
    SELECT 'f_viagem' AS table_name, idviagem AS key_value FROM f_viagem
    UNION ALL SELECT 'd_tempo', idtempo FROM d_tempo
    UNION ALL SELECT 'barco', idbarco FROM barco
    UNION ALL SELECT 'condutor', idcondutor FROM condutor
    UNION ALL SELECT 'localizacao', idlocalizacao FROM localizacao
    UNION ALL SELECT 'contentores', idcontentor FROM contentores
    UNION ALL SELECT 'staged_facts', idviagem FROM f_viagem
    UNION ALL SELECT 'staged_facts', idviagem FROM viagem WHERE status = 'concluida'
    UNION ALL
    SELECT 'staged_facts', if(regexp_full_match(idviagem, ' *[+-]?\d+ *'), TRY_CAST(idviagem AS BIGINT), NULL)
    FROM voyage_feed
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
