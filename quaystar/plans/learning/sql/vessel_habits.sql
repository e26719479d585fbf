-- The rows of vessel_segments, without the segment.
SELECT d_barco_idbarco AS idbarco, ln(count(*)) AS log_voyages, coalesce(avg(num_contentores), 0) AS mean_containers,
       coalesce(avg(duracao_viagem_horas), 0)::DOUBLE AS mean_hours
FROM f_viagem
GROUP BY d_barco_idbarco
