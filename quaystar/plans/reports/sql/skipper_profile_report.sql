SELECT certificacao, if(idadecondutor > 0, idadecondutor // 10 * 10, NULL) AS age_band,
       count(DISTINCT idcondutor) AS skippers,
       count(*) AS voyages,
       coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
       coalesce(sum(num_contentores), 0)::BIGINT AS containers,
       coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
       count(*) FILTER (estado_mar IN (4, 5)) / nullif(count(estado_mar), 0) AS rough_share
FROM f_viagem JOIN condutor ON d_condutor_idcondutor = idcondutor
GROUP BY 1, 2
