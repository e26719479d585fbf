-- uses: first_voyages
SELECT datachegada AS data_chegada, lower(rtrim(pais_origem, ' ')) AS pais, count(*) AS voyages,
       sum(numerocontentores)::BIGINT AS containers, sum(receita_taxas_eur)::DECIMAL(22, 2) AS revenue_eur
FROM first_voyages
GROUP BY ALL
