WITH ranked AS (
    SELECT d_barco_idbarco AS idbarco, count(*) AS voyages, sum(receita_taxas_eur)::DECIMAL(22, 2) AS revenue_eur,
           row_number() OVER richest_first AS position,
           sum(sum(receita_taxas_eur)) OVER richest_first AS so_far,
           sum(sum(receita_taxas_eur)) OVER () AS overall
    FROM f_viagem
    GROUP BY d_barco_idbarco
    HAVING sum(receita_taxas_eur) > 0
    WINDOW richest_first AS (ORDER BY sum(receita_taxas_eur) DESC, d_barco_idbarco)
)
SELECT idbarco, voyages, revenue_eur, position, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue_eur) * 5 < overall * 4 THEN 'A'
            WHEN (so_far - revenue_eur) * 20 < overall * 19 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
