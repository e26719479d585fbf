-- uses: new_voyages
-- The voyages that a load inserts, as a load that never saw the largest delivery would have them.
WITH withdrawn AS (
    SELECT received_on FROM new_voyages JOIN voyage_feed USING (record_no)
    GROUP BY received_on ORDER BY count(*) DESC, received_on LIMIT 1
), remaining AS (
    SELECT * FROM voyage_feed_typed
    WHERE record_no IN (SELECT record_no FROM voyage_feed ANTI JOIN withdrawn USING (received_on))
    QUALIFY row_number() OVER (PARTITION BY idviagem ORDER BY record_no) = 1
)
SELECT idviagem,
       CASE WHEN r.record_no IS NULL THEN 'deleted' WHEN r.record_no = n.record_no THEN 'kept' ELSE 'replaced' END
           AS action,
       r.record_no,
       lower(rtrim(r.nomebarco, ' ')) AS barco_nome,
       lower(rtrim(r.nomecondutor, ' ')) AS condutor_nome,
       lower(rtrim(r.cidade_origem, ' ')) AS origem_cidade,
       r.datapartida AS data_partida, r.datachegada AS data_chegada, r.receita_taxas_eur,
       r.numerocontentores AS num_contentores, r.peso AS peso_total_contentores_kg, r.capacidadeteu AS teu_total,
       r.duracao_viagem_horas
FROM new_voyages n LEFT JOIN remaining r USING (idviagem)
