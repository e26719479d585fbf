-- uses: latest_sea_reports
SELECT idviagem, record_no, estado_mar, distancia_km FROM latest_sea_reports
