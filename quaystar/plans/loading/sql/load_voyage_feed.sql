-- uses: minted_members, feed_measures
WITH members AS (
    SELECT dimension, natural_key, member_id FROM stored_members
    UNION ALL
    SELECT dimension, natural_key, member_id FROM minted_members
)
SELECT * FROM (
    SELECT idviagem,
           min(member_id) FILTER (place = 1) AS d_barco_idbarco,
           min(member_id) FILTER (place = 2) AS d_condutor_idcondutor,
           min(member_id) FILTER (place = 3) AS d_localizacao_idlocalizacao,
           min(member_id) FILTER (place = 4) AS d_tempo_partida,
           min(member_id) FILTER (place = 5) AS d_tempo_chegada
    FROM feed_mentions
    JOIN members USING (dimension, natural_key)
    GROUP BY idviagem
)
JOIN feed_measures USING (idviagem)
ANTI JOIN f_viagem USING (idviagem)
