-- uses: minted_members
SELECT member_id AS idbarco, nomebarco AS nome, tipobarco AS tipo,
       round(70 + 330 * (('0x' || md5('tamanho:' || replace(natural_key, chr(31), ':'))[:8])::BIGINT / 4294967296), 1)
           ::DECIMAL(10, 2) AS tamanho,
       pais_origem AS pais, capacidadeteu, 'Empresa Desconhecida (csv)' AS nomeempresa
FROM minted_members
JOIN first_voyages USING (record_no)
WHERE dimension = 'd_barco'
