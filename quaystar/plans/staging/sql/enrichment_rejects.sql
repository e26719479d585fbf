-- uses: feed_faults
SELECT record_no, column_name, value, problem FROM feed_faults WHERE feed = 'enrichment_feed'
