-- uses: warehouse_growth_by_year
SELECT past.ano AS as_of_year, later.ano AS target_year,
       past.total_voyages / (past.ano - (SELECT min(ano) FROM warehouse_growth_by_year) + 1) AS predicted_voyages,
       later.voyages AS actual_voyages,
       past.total_voyages / (past.ano - (SELECT min(ano) FROM warehouse_growth_by_year) + 1)
           / nullif(later.voyages, 0) AS predicted_to_actual
FROM warehouse_growth_by_year past
JOIN warehouse_growth_by_year later ON later.ano - past.ano BETWEEN 1 AND 5
