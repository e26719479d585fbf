-- uses: voyage_feed_typed
SELECT record_no,
       (SELECT min(idtempo) FROM d_tempo WHERE datacompleta = datapartida) AS d_tempo_partida,
       (SELECT min(idtempo) FROM d_tempo WHERE datacompleta = datachegada) AS d_tempo_chegada
FROM voyage_feed_typed
