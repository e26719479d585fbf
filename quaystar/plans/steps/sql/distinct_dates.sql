-- uses: voyage_feed_typed
SELECT * FROM (
    SELECT datapartida AS datacompleta, record_no, false AS as_arrival FROM voyage_feed_typed
    UNION ALL
    SELECT datachegada, record_no, true FROM voyage_feed_typed
)
QUALIFY row_number() OVER (PARTITION BY datacompleta ORDER BY record_no, as_arrival) = 1
