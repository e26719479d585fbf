-- The rows of impute_sea_state, without the model's prediction.
SELECT idviagem, if(estado_mar BETWEEN 1 AND 5, 'test', 'fill') AS role, estado_mar
FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
QUALIFY role = 'fill' OR ano = max(ano) FILTER (estado_mar BETWEEN 1 AND 5) OVER ()
