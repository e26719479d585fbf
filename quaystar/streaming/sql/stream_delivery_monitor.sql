-- uses: first_voyages
SELECT received_on, count(*) AS records,
       count(*) FILTER (sound.record_no IS NULL) AS rejected,
       count(*) FILTER (sound.record_no IS NOT NULL AND kept.record_no IS NULL) AS repeated,
       count(kept.record_no) AS accepted,
       count(*) FILTER (received_on - kept.datachegada > 28) AS late,
       max(received_on - kept.datachegada)::INTEGER AS max_delay_days
FROM voyage_feed r
LEFT JOIN voyage_feed_typed sound ON sound.record_no = r.record_no
LEFT JOIN first_voyages kept ON kept.record_no = r.record_no
GROUP BY received_on
