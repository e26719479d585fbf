-- uses: new_voyages
SELECT ano, mes,
       count(*) AS voyages,
       coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
       coalesce(sum(num_contentores), 0)::BIGINT AS containers,
       coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
       count(*) FILTER (added) AS added_voyages
FROM (
    SELECT ano, mes, receita_taxas_eur, num_contentores, peso_total_contentores_kg, false AS added
    FROM f_viagem JOIN d_tempo ON d_tempo_chegada = idtempo
    UNION ALL
    SELECT year(datachegada)::INTEGER, month(datachegada)::INTEGER, receita_taxas_eur, numerocontentores, peso, true
    FROM new_voyages
)
GROUP BY ano, mes
