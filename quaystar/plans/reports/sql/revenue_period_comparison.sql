WITH months AS (
    SELECT pais, ano, mes, coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur
    FROM f_viagem
    JOIN d_tempo ON d_tempo_chegada = idtempo
    JOIN localizacao ON d_localizacao_idlocalizacao = idlocalizacao
    GROUP BY ALL
)
SELECT m.*, last_month.revenue_eur AS previous_month_eur, last_year.revenue_eur AS previous_year_eur,
       (sum(m.revenue_eur) OVER (PARTITION BY m.pais, m.ano ORDER BY m.mes))::DECIMAL(22, 2) AS year_to_date_eur,
       m.revenue_eur::DOUBLE / nullif(last_year.revenue_eur::DOUBLE, 0) AS year_on_year
FROM months m
LEFT JOIN months last_month
    ON last_month.pais IS NOT DISTINCT FROM m.pais AND last_month.ano * 12 + last_month.mes = m.ano * 12 + m.mes - 1
LEFT JOIN months last_year
    ON last_year.pais IS NOT DISTINCT FROM m.pais AND last_year.ano = m.ano - 1 AND last_year.mes = m.mes
