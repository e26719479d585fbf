-- uses: keyed_members
-- The members of all four dimensions of the stored warehouse.
SELECT dimension, member_id, natural_key FROM keyed_members WHERE facts > 0
UNION ALL
SELECT 'd_tempo', idtempo, datacompleta::VARCHAR FROM d_tempo
