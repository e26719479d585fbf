-- uses: stored_members
SELECT 'f_viagem' AS table_name, count(*) AS row_count FROM f_viagem
UNION ALL
SELECT dimension, count(member_id)
FROM (VALUES ('d_barco'), ('d_condutor'), ('d_localizacao'), ('d_tempo')) dimensions (dimension)
LEFT JOIN stored_members USING (dimension)
GROUP BY dimension
