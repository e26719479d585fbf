-- uses: voyage_feed_typed
SELECT record_no, NULL::INTEGER AS estado_mar, NULL::DECIMAL(10, 1) AS distancia_km,
       'Empresa Desconhecida (csv)' AS nomeempresa
FROM voyage_feed_typed
