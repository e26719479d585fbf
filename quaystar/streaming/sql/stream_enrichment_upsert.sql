-- uses: load_enrichment
SELECT idviagem, f.estado_mar, f.distancia_km, record_no AS applied_record_no
FROM load_enrichment f LEFT JOIN latest_sea_reports USING (idviagem)
