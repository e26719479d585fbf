-- The history that seasonal_growth_forecast fits, without its empty months.
SELECT ano * 12 + mes - 1 AS month_number, count(*) AS voyages
FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
GROUP BY month_number
