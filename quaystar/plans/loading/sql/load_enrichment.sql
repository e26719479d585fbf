-- uses: latest_sea_reports
SELECT f.* REPLACE (
    if(r.idviagem IS NULL, f.estado_mar, r.estado_mar) AS estado_mar,
    if(r.idviagem IS NULL, f.distancia_km, r.distancia_km) AS distancia_km
)
FROM f_viagem f
LEFT JOIN latest_sea_reports r ON f.idviagem = r.idviagem
