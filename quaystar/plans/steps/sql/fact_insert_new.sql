-- uses: load_relational
WITH used AS (
    SELECT data_partida AS datacompleta, [idviagem, 0] AS place FROM load_relational
    UNION ALL
    SELECT data_chegada, [idviagem, 1] FROM load_relational
), dates AS (
    SELECT datacompleta, min(idtempo) AS idtempo FROM d_tempo GROUP BY datacompleta
    UNION ALL
    SELECT datacompleta, row_number() OVER (ORDER BY min(place)) + (SELECT coalesce(max(idtempo), 0) FROM d_tempo)
    FROM used ANTI JOIN d_tempo USING (datacompleta)
    GROUP BY datacompleta
)
SELECT * FROM f_viagem
UNION ALL
SELECT facts.* REPLACE (p.idtempo AS data_partida, c.idtempo AS data_chegada)
FROM load_relational facts
JOIN dates p ON p.datacompleta = facts.data_partida
JOIN dates c ON c.datacompleta = facts.data_chegada
