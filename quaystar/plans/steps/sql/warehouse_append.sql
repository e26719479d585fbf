-- uses: warehouse_init, minted_members, new_voyages
WITH added AS (
    SELECT dimension FROM minted_members UNION ALL SELECT 'f_viagem' FROM new_voyages
)
SELECT table_name, row_count AS rows_before,
       row_count + (SELECT count(*) FROM added WHERE dimension = table_name) AS rows_after
FROM warehouse_init
