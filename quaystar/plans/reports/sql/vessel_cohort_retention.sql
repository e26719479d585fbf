WITH arrivals AS (
    SELECT d_barco_idbarco AS idbarco, ano, trimestre, receita_taxas_eur
    FROM f_viagem JOIN d_tempo ON d_tempo_chegada = idtempo
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_ano, cohort_trimestre) AS cohort_vessels
    FROM (
        SELECT idbarco, ano AS cohort_ano, trimestre AS cohort_trimestre FROM arrivals
        QUALIFY row_number() OVER (PARTITION BY idbarco ORDER BY ano, trimestre) = 1
    )
)
SELECT cohort_ano, cohort_trimestre, 4 * (ano - cohort_ano) + trimestre - cohort_trimestre AS quarters_since,
       cohort_vessels, count(DISTINCT idbarco) AS active_vessels,
       count(DISTINCT idbarco) / cohort_vessels AS retention,
       coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur
FROM arrivals JOIN cohorts USING (idbarco)
GROUP BY 1, 2, 3, 4
