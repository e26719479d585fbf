WITH totals AS (
    SELECT (2 - bit_count(grouping(pais, cidade)))::INTEGER AS depth, pais, cidade,
           count(*) AS voyages,
           coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
           coalesce(sum(num_contentores), 0)::BIGINT AS containers,
           coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
           count(DISTINCT d_barco_idbarco) AS vessels
    FROM f_viagem JOIN localizacao ON d_localizacao_idlocalizacao = idlocalizacao
    GROUP BY ROLLUP (pais, cidade)
    HAVING count(*) > 0
)
SELECT t.*, t.voyages / parent.voyages AS share_of_parent
FROM totals t
LEFT JOIN totals parent ON parent.depth = t.depth - 1 AND (t.depth = 1 OR parent.pais IS NOT DISTINCT FROM t.pais)
