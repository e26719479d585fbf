SELECT tipo, estado_mar, count(*) AS voyages, sum(km) / sum(hours) AS kmh, median(hours) AS median_hours,
       sum(km) / sum(hours) / (sum(sum(km)) OVER of_type / sum(sum(hours)) OVER of_type) AS relative_speed
FROM (
    SELECT lower(rtrim(tipobarco, ' ')) AS tipo, estado_mar, distancia_km::DOUBLE AS km,
           duracao_viagem_horas::DOUBLE AS hours
    FROM f_viagem JOIN barco ON d_barco_idbarco = idbarco
)
WHERE estado_mar IS NOT NULL AND km > 0 AND hours > 0
GROUP BY tipo, estado_mar
WINDOW of_type AS (PARTITION BY tipo)
