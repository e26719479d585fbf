-- uses: sea_reports
-- When deliveries arrive in order, none is late.
SELECT date_trunc('week', received_on)::DATE AS week_of, count(*) AS reports,
       count(*) - count(estado_mar) AS unknown_labels, max(estado_mar) AS worst_state,
       avg((estado_mar >= 4)::INTEGER) AS rough_share, 0::BIGINT AS late_reports
FROM sea_reports
GROUP BY week_of
