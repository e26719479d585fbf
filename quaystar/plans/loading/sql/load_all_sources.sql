-- uses: loadable_voyages, keyed_members, feed_mentions, feed_measures, latest_sea_reports
WITH used AS (
    SELECT unnest(['d_barco', 'd_condutor', 'd_localizacao']) AS dimension,
           unnest([d_barco_idbarco, d_condutor_idcondutor, d_localizacao_idlocalizacao]) AS member_id
    FROM loadable_voyages
), held AS (
    SELECT dimension, natural_key, member_id FROM keyed_members SEMI JOIN used USING (dimension, member_id)
), mentions AS (
    SELECT * FROM feed_mentions ANTI JOIN loadable_voyages USING (idviagem) WHERE place <= 3
), members AS (
    SELECT * FROM held
    UNION ALL
    SELECT dimension, natural_key,
           row_number() OVER (PARTITION BY dimension ORDER BY first_use)
               + coalesce((SELECT max(member_id) FROM held WHERE held.dimension = unseen.dimension), 0)
    FROM (
        SELECT dimension, natural_key, min(record_no) AS first_use
        FROM mentions ANTI JOIN held USING (dimension, natural_key)
        GROUP BY ALL
    ) unseen
), feed_keys AS (
    SELECT idviagem,
           min(member_id) FILTER (place = 1) AS d_barco_idbarco,
           min(member_id) FILTER (place = 2) AS d_condutor_idcondutor,
           min(member_id) FILTER (place = 3) AS d_localizacao_idlocalizacao
    FROM mentions JOIN members USING (dimension, natural_key)
    GROUP BY idviagem
), facts AS (
    SELECT *, 'relational' AS source FROM loadable_voyages
    UNION ALL BY NAME
    SELECT *, 'feed' AS source
    FROM feed_keys
    JOIN feed_measures USING (idviagem)
    JOIN (SELECT idviagem, datapartida AS data_partida, datachegada AS data_chegada FROM first_voyages)
        USING (idviagem)
)
SELECT f.* REPLACE (r.estado_mar AS estado_mar, r.distancia_km AS distancia_km)
FROM facts f
LEFT JOIN latest_sea_reports r ON f.idviagem = r.idviagem
