-- uses: sea_reports
-- Each voyage's last sound enrichment record.
SELECT * FROM sea_reports QUALIFY row_number() OVER (PARTITION BY idviagem ORDER BY record_no DESC) = 1
