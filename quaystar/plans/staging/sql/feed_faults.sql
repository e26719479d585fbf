-- Every faulty field of both feeds.
WITH fields AS (
    SELECT 'voyage_feed' AS feed, record_no, column_name, value
    FROM voyage_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, received_on))))
    UNION ALL
    SELECT 'enrichment_feed', record_no, column_name, value
    FROM enrichment_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (id_viagem, distancia_km))
), kinds AS (
    SELECT *, replace(trim(value), ',', '.') AS number,
           CASE WHEN column_name IN ('idviagem', 'id_viagem') THEN 'long'
                WHEN column_name IN ('numerocontentores', 'capacidadeteu', 'idadecondutor') THEN 'int'
                WHEN column_name IN ('taxa', 'peso', 'distancia_km') THEN 'decimal'
                WHEN column_name IN ('datapartida', 'datachegada') THEN 'date'
                ELSE 'text'
           END AS kind
    FROM fields
), judged AS (
    SELECT feed, record_no, column_name, value,
           CASE WHEN kind = 'text'
                    THEN CASE WHEN length(value) > if(column_name = 'sexo', 255, 512) THEN 'too_big' END
                WHEN coalesce(value, '') = '' THEN 'missing'
                WHEN kind = 'date'
                    THEN CASE WHEN NOT regexp_full_match(value, '\d\d?/\d\d?/\d{4}') OR value LIKE '%/0000'
                                   OR try_strptime(value, '%d/%m/%Y') IS NULL THEN 'malformed' END
                WHEN kind <> 'decimal' AND NOT regexp_full_match(value, ' *[+-]?\d+ *') THEN 'malformed'
                WHEN NOT regexp_full_match(value, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *') THEN 'malformed'
                WHEN kind = 'long' AND TRY_CAST(number AS BIGINT) IS NULL
                     OR kind = 'int' AND TRY_CAST(number AS INTEGER) IS NULL
                     OR column_name = 'peso' AND TRY_CAST(number AS DECIMAL(12, 3)) IS NULL
                     OR column_name = 'distancia_km' AND TRY_CAST(number AS DECIMAL(10, 1)) IS NULL
                     OR column_name = 'taxa'
                        AND coalesce(abs(round(TRY_CAST(number AS DECIMAL(32, 18)) * 0.86, 2)) >= 10000000000, true)
                    THEN 'too_big'
           END AS problem
    FROM kinds
)
SELECT * FROM judged WHERE problem IS NOT NULL
