WITH totals AS (
    SELECT (2 - bit_count(grouping(nomeempresabarco, idbarco)))::INTEGER AS depth,
           nomeempresabarco AS nomeempresa, idbarco,
           count(*) AS voyages,
           coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
           coalesce(sum(num_contentores), 0)::BIGINT AS containers,
           coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
           coalesce(sum(teu_total), 0)::BIGINT AS teu
    FROM f_viagem
    JOIN barco ON d_barco_idbarco = idbarco
    LEFT JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
    GROUP BY ROLLUP (nomeempresabarco, idbarco)
    HAVING count(*) > 0
)
SELECT *, containers / nullif(teu, 0) AS containers_per_teu,
       rank() OVER (PARTITION BY depth, if(depth = 2, nomeempresa, NULL) ORDER BY revenue_eur DESC) AS revenue_rank
FROM totals
