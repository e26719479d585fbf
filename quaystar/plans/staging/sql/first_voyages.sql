-- uses: voyage_feed_typed
-- Each voyage's first sound record.
SELECT * FROM voyage_feed_typed QUALIFY row_number() OVER (PARTITION BY idviagem ORDER BY record_no) = 1
