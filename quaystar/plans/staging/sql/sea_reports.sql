-- uses: enrichment_rejects, sea_state_labels
-- The sound enrichment records, typed and coded.
SELECT record_no, received_on, TRY_CAST(id_viagem AS BIGINT) AS idviagem, code AS estado_mar,
       TRY_CAST(replace(distancia_km, ',', '.') AS DECIMAL(10, 1)) AS distancia_km
FROM enrichment_feed e
JOIN sea_state_labels ON label = coalesce(e.estado_mar, '')
ANTI JOIN enrichment_rejects USING (record_no)
