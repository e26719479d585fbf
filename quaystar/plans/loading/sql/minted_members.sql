-- uses: feed_mentions, stored_members
-- The members that a feed load adds to the stored warehouse, with the record that first names each.
SELECT dimension, natural_key, record_no,
       row_number() OVER (PARTITION BY dimension ORDER BY record_no, place)
           + coalesce((SELECT max(member_id) FROM stored_members s WHERE s.dimension = m.dimension), 0) AS member_id
FROM (
    SELECT * FROM feed_mentions
    ANTI JOIN f_viagem USING (idviagem)
    ANTI JOIN stored_members USING (dimension, natural_key)
    QUALIFY row_number() OVER (PARTITION BY dimension, natural_key ORDER BY record_no, place) = 1
) m
