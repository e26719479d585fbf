-- The exact figures that approx_active_fleet estimates.
SELECT 3 - bit_count(grouping(ano, trimestre, mes)) AS depth, ano, trimestre, mes, count(*) AS voyages,
       count(DISTINCT d_barco_idbarco) AS vessels, count(DISTINCT d_condutor_idcondutor) AS skippers
FROM f_viagem JOIN d_tempo ON d_tempo_chegada = idtempo
GROUP BY ROLLUP (ano, trimestre, mes)
HAVING count(*) > 0
