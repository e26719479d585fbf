SELECT idviagem, coalesce(reported, of_origin, overall) AS distancia_km,
       CASE WHEN reported IS NOT NULL THEN 'reported'
            WHEN of_origin IS NOT NULL THEN 'origin'
            WHEN overall IS NOT NULL THEN 'overall'
            ELSE 'none'
       END AS basis
FROM (
    SELECT idviagem, d_localizacao_idlocalizacao, distancia_km AS reported,
           (SELECT list_sort(list(distancia_km))[(count(*) + 1) // 2] FROM f_viagem WHERE distancia_km > 0) AS overall
    FROM f_viagem
)
LEFT JOIN (
    SELECT d_localizacao_idlocalizacao, list_sort(list(distancia_km))[(count(*) + 1) // 2] AS of_origin
    FROM f_viagem WHERE distancia_km > 0 GROUP BY 1
) USING (d_localizacao_idlocalizacao)
