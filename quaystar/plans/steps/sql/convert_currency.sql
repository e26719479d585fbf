-- uses: faultless_fields
SELECT record_no, raw.taxa,
       round(replace(clean.taxa, ',', '.')::DECIMAL(32, 18) * 0.86, 2)::DECIMAL(12, 2) AS revenue_eur
FROM voyage_feed raw JOIN faultless_fields clean USING (record_no)
