-- Container and fee totals of every operational voyage.
SELECT idviagem,
       coalesce(c.n, 0) AS container_rows,
       coalesce(t.n, 0) AS fee_rows,
       coalesce(c.containers, 0) AS num_contentores,
       coalesce(c.weight, 0)::DECIMAL(22, 3) AS peso_total_contentores_kg,
       coalesce(t.revenue, 0)::DECIMAL(22, 2) AS receita_taxas_eur
FROM viagem
LEFT JOIN (
    SELECT viagem_idviagem AS idviagem, count(*) AS n, count(DISTINCT idcontentor) AS containers,
           sum(pesocontentor) AS weight
    FROM contentores GROUP BY 1
) c USING (idviagem)
LEFT JOIN (
    SELECT viagem_idviagem AS idviagem, count(*) AS n, sum(valor) AS revenue FROM taxas GROUP BY 1
) t USING (idviagem)
