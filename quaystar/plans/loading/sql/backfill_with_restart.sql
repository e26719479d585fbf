-- uses: loadable_voyages
WITH mentions AS (
    SELECT year(data_partida) AS ano,
           unnest(['vessel', 'skipper', 'location', 'date', 'date']) AS kind,
           unnest([d_barco_idbarco::VARCHAR, d_condutor_idcondutor::VARCHAR, d_localizacao_idlocalizacao::VARCHAR,
                   data_partida::VARCHAR, data_chegada::VARCHAR]) AS member
    FROM loadable_voyages
), firsts AS (
    SELECT kind, min(ano) AS first_year FROM mentions GROUP BY kind, member
), years AS (
    SELECT year(data_partida)::INTEGER AS ano, count(*) AS voyages, sum(receita_taxas_eur) AS revenue
    FROM loadable_voyages GROUP BY 1
)
SELECT ano, voyages,
       (SELECT count(*) FROM firsts WHERE first_year = ano AND kind = 'vessel') AS new_vessels,
       (SELECT count(*) FROM firsts WHERE first_year = ano AND kind = 'skipper') AS new_skippers,
       (SELECT count(*) FROM firsts WHERE first_year = ano AND kind = 'location') AS new_locations,
       (SELECT count(*) FROM firsts WHERE first_year = ano AND kind = 'date') AS new_dates,
       revenue::DECIMAL(22, 2) AS revenue_eur
FROM years
