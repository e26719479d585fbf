SELECT table_name, idviagem, column_name
FROM (
    SELECT 'f_viagem' AS table_name, idviagem, COLUMNS('^d_') IS NULL FROM f_viagem
    UNION ALL
    SELECT 'viagem', idviagem, barco_idbarco IS NULL, condutor_idcondutor IS NULL,
           localizacao_idlocalizacao IS NULL, datapartida IS NULL, datachegada IS NULL
    FROM viagem WHERE status = 'concluida'
) UNPIVOT (absent FOR column_name IN (COLUMNS('^d_')))
WHERE absent
