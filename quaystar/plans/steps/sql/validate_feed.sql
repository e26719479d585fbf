-- uses: voyage_feed_rejects
SELECT record_no, count(column_name) = 0 AS sound,
       coalesce(string_agg(column_name, ',' ORDER BY column_name), '') AS faulty_fields
FROM voyage_feed LEFT JOIN voyage_feed_rejects USING (record_no)
GROUP BY record_no
