-- uses: load_enrichment
SELECT * FROM load_enrichment SEMI JOIN sea_reports USING (idviagem)
