-- uses: first_voyages
-- The five members that each voyage's first record names. "place" is that of the key in the fact table.
SELECT record_no, idviagem, unnest([1, 2, 3, 4, 5]) AS place,
       unnest(['d_barco', 'd_condutor', 'd_localizacao', 'd_tempo', 'd_tempo']) AS dimension,
       unnest([
           concat_ws(chr(31), lower(rtrim(nomebarco, ' ')), lower(rtrim(tipobarco, ' ')), capacidadeteu),
           concat_ws(chr(31), lower(rtrim(nomecondutor, ' ')), idadecondutor, lower(rtrim(certificacao, ' '))),
           concat_ws(chr(31), lower(rtrim(cidade_origem, ' ')), lower(rtrim(pais_origem, ' '))),
           datapartida::VARCHAR,
           datachegada::VARCHAR
       ]) AS natural_key
FROM first_voyages
