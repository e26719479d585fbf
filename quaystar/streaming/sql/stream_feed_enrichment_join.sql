-- uses: voyage_feed_typed, sea_reports
SELECT v.record_no AS voyage_record_no, r.record_no AS enrichment_record_no, v.idviagem,
       (r.received_on - delivered.received_on)::INTEGER AS lag_days, estado_mar, distancia_km
FROM voyage_feed_typed v
JOIN voyage_feed delivered ON delivered.record_no = v.record_no
JOIN sea_reports r ON r.idviagem = v.idviagem
WHERE abs(lag_days) <= 28
