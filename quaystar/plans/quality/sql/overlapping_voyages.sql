WITH sailed AS (
    SELECT * FROM viagem WHERE status = 'concluida' AND datachegada > datapartida
)
SELECT * FROM (
    SELECT idviagem,
           (SELECT count(*) FROM sailed b
            WHERE b.barco_idbarco = a.barco_idbarco AND b.idviagem <> a.idviagem
              AND b.datapartida < a.datachegada AND a.datapartida < b.datachegada) AS vessel_overlaps,
           (SELECT count(*) FROM sailed b
            WHERE b.condutor_idcondutor = a.condutor_idcondutor AND b.idviagem <> a.idviagem
              AND b.datapartida < a.datachegada AND a.datapartida < b.datachegada) AS skipper_overlaps
    FROM sailed a
)
WHERE vessel_overlaps > 0 OR skipper_overlaps > 0
