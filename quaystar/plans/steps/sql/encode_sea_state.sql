-- uses: sea_state_labels
SELECT record_no, estado_mar, code FROM enrichment_feed JOIN sea_state_labels ON label = coalesce(estado_mar, '')
