SELECT grouping(ano, pais, tipobarco, estado_mar)::INTEGER AS rolled_up, ano, pais, tipobarco AS tipo, estado_mar,
       count(*) AS voyages,
       coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
       coalesce(sum(num_contentores), 0)::BIGINT AS containers,
       coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
       count(DISTINCT idbarco) AS vessels
FROM f_viagem
JOIN d_tempo ON d_tempo_partida = idtempo
JOIN localizacao ON d_localizacao_idlocalizacao = idlocalizacao
JOIN barco ON d_barco_idbarco = idbarco
GROUP BY CUBE (ano, pais, tipobarco, estado_mar)
HAVING count(*) > 0
