WITH pointers AS (
    SELECT 'f_viagem' AS table_name, column_name, missing_id
    FROM f_viagem UNPIVOT (missing_id FOR column_name IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'viagem', column_name, missing_id FROM viagem UNPIVOT (missing_id FOR column_name IN (COLUMNS('_id')))
    UNION ALL SELECT 'barco', 'empresabarco_idempresabarco', empresabarco_idempresabarco FROM barco
    UNION ALL SELECT 'contentores', 'viagem_idviagem', viagem_idviagem FROM contentores
    UNION ALL SELECT 'taxas', 'viagem_idviagem', viagem_idviagem FROM taxas
), parents AS (
    SELECT 'barco' AS parent_table, idbarco AS missing_id FROM barco
    UNION ALL SELECT 'condutor', idcondutor FROM condutor
    UNION ALL SELECT 'localizacao', idlocalizacao FROM localizacao
    UNION ALL SELECT 'd_tempo', idtempo FROM d_tempo
    UNION ALL SELECT 'empresabarco', idempresabarco FROM empresabarco
    UNION ALL SELECT 'viagem', idviagem FROM viagem
)
SELECT *, count(*) AS orphan_rows
FROM (
    SELECT *, if(column_name LIKE 'd_tempo%', 'd_tempo', regexp_extract(column_name, '_id([a-z]+)', 1)) AS parent_table
    FROM pointers WHERE missing_id IS NOT NULL
)
ANTI JOIN parents USING (parent_table, missing_id)
GROUP BY ALL
