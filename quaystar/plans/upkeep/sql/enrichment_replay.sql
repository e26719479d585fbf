-- uses: enrichment_pending, load_relational
SELECT idviagem, estado_mar, distancia_km, record_no, waiting_since
FROM enrichment_pending SEMI JOIN load_relational USING (idviagem)
