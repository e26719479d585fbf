-- uses: voyage_feed_typed
SELECT record_no, capacidadeteu AS teu_total, pais_origem AS pais FROM voyage_feed_typed
