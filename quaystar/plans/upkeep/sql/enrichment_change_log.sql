-- uses: sea_reports
SELECT * FROM (
    SELECT record_no, idviagem,
           if(row_number() OVER reports = 1, f.estado_mar, lag(r.estado_mar) OVER reports) AS old_estado_mar,
           r.estado_mar AS new_estado_mar,
           if(row_number() OVER reports = 1, f.distancia_km, lag(r.distancia_km) OVER reports) AS old_distancia_km,
           r.distancia_km AS new_distancia_km
    FROM sea_reports r JOIN f_viagem f USING (idviagem)
    WINDOW reports AS (PARTITION BY idviagem ORDER BY record_no)
)
WHERE old_estado_mar IS DISTINCT FROM new_estado_mar OR old_distancia_km IS DISTINCT FROM new_distancia_km
