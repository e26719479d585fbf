-- uses: latest_sea_reports
SELECT idviagem, records, waiting_since, record_no, estado_mar, distancia_km,
       idviagem IN (SELECT idviagem FROM viagem) AS in_source
FROM latest_sea_reports
JOIN (SELECT idviagem, count(*) AS records, min(received_on) AS waiting_since FROM sea_reports GROUP BY idviagem)
    USING (idviagem)
ANTI JOIN f_viagem USING (idviagem)
