-- The exact figures that approx_feed_profile estimates.
WITH fields AS (
    SELECT 'voyage_feed' AS table_name, record_no, column_name, value
    FROM voyage_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, received_on))))
    UNION ALL
    SELECT 'enrichment_feed', record_no, column_name, value
    FROM enrichment_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (id_viagem, estado_mar, distancia_km))
)
SELECT table_name, column_name, count(record_no) AS records, count(record_no) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, max(length(value)) AS max_length,
       count(DISTINCT value) AS distinct_count
FROM information_schema.columns
LEFT JOIN fields USING (table_name, column_name)
WHERE table_name IN ('voyage_feed', 'enrichment_feed') AND data_type = 'VARCHAR'
GROUP BY table_name, column_name
