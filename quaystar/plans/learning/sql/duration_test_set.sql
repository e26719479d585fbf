-- The rows of predict_voyage_duration, without the model's prediction.
WITH usable AS (
    SELECT *, ano = max(ano) OVER () AS tested
    FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
    WHERE duracao_viagem_horas > 0 AND distancia_km > 0
)
SELECT idviagem, duracao_viagem_horas AS actual_hours,
       distancia_km * (SELECT sum(duracao_viagem_horas) / sum(distancia_km) FROM usable WHERE NOT tested)
           AS baseline_hours
FROM usable
WHERE tested
