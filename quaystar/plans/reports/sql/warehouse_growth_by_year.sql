WITH facts AS (
    SELECT f_viagem.*, ano AS departed FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
), years AS (
    SELECT unnest(generate_series(min(departed), max(departed)))::INTEGER AS ano FROM facts
)
SELECT ano, count(*) FILTER (departed = ano) AS voyages, count(*) AS total_voyages,
       count(*) * 100 / 1048576 AS total_mb,
       count(DISTINCT d_barco_idbarco) - count(DISTINCT d_barco_idbarco) FILTER (departed < ano) AS new_vessels,
       count(DISTINCT d_condutor_idcondutor) - count(DISTINCT d_condutor_idcondutor) FILTER (departed < ano)
           AS new_skippers,
       count(DISTINCT d_localizacao_idlocalizacao)
           - count(DISTINCT d_localizacao_idlocalizacao) FILTER (departed < ano) AS new_locations
FROM years JOIN facts ON departed <= ano
GROUP BY ano
