-- All the values of which approx_load_quantiles estimates quantiles.
WITH voyages AS (
    SELECT * FROM viagem JOIN localizacao ON localizacao_idlocalizacao = idlocalizacao WHERE status = 'concluida'
), amounts (pais, measure, amount) AS (
    SELECT pais, 'container_kg', pesocontentor FROM voyages JOIN contentores ON viagem_idviagem = idviagem
    UNION ALL SELECT pais, 'fee_eur', valor FROM voyages JOIN taxas ON viagem_idviagem = idviagem
    UNION ALL SELECT pais, 'duration_hours', date_sub('hour', datapartida, datachegada) FROM voyages
)
SELECT pais, measure, list(amount::DOUBLE ORDER BY amount) AS amounts
FROM amounts
WHERE amount IS NOT NULL
GROUP BY ALL
