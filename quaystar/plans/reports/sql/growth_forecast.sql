SELECT *, total_voyages / history_years AS voyages_per_year, 5 * voyages_per_year AS voyages_5_years,
       voyages_5_years * 100 / 1048576 AS mb_5_years
FROM (
    SELECT count(*) AS total_voyages, min(ano) AS first_year, max(ano) AS last_year,
           coalesce(max(ano) - min(ano) + 1, 1) AS history_years
    FROM f_viagem LEFT JOIN d_tempo ON d_tempo_partida = idtempo
)
