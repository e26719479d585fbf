-- uses: voyage_feed_rejects
-- The raw number and date fields of the voyage feed, with null for each faulty one.
SELECT record_no,
       if('idviagem' IN faulty, NULL, idviagem) AS idviagem,
       if('datapartida' IN faulty, NULL, datapartida) AS datapartida,
       if('datachegada' IN faulty, NULL, datachegada) AS datachegada,
       if('taxa' IN faulty, NULL, taxa) AS taxa,
       if('numerocontentores' IN faulty, NULL, numerocontentores) AS numerocontentores,
       if('peso' IN faulty, NULL, peso) AS peso,
       if('capacidadeteu' IN faulty, NULL, capacidadeteu) AS capacidadeteu,
       if('idadecondutor' IN faulty, NULL, idadecondutor) AS idadecondutor
FROM voyage_feed
LEFT JOIN (SELECT record_no, list(column_name) AS faulty FROM voyage_feed_rejects GROUP BY 1) USING (record_no)
