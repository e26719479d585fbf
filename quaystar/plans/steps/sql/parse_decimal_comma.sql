-- uses: faultless_fields
SELECT record_no, raw.peso, replace(clean.peso, ',', '.')::DECIMAL(12, 3) AS weight_kg
FROM voyage_feed raw JOIN faultless_fields clean USING (record_no)
