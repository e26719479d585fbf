SELECT ano, pais, tipobarco AS tipo,
       count(*) AS voyages,
       coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
       coalesce(sum(num_contentores), 0)::BIGINT AS containers,
       coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
       avg(duracao_viagem_horas)::DOUBLE AS mean_hours
FROM f_viagem
JOIN d_tempo ON d_tempo_chegada = idtempo
JOIN localizacao ON d_localizacao_idlocalizacao = idlocalizacao
JOIN barco ON d_barco_idbarco = idbarco
WHERE estado_mar IN (4, 5) AND trimestre IN (1, 4)
GROUP BY ALL
