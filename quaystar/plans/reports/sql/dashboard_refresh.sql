WITH labelled AS (
    SELECT f_viagem.*, ano,
           unnest(['overview', 'months', 'sea_states', 'origin_countries', 'vessel_types', 'companies',
                   'certifications']) AS data_set,
           unnest([NULL, mes::VARCHAR, estado_mar::VARCHAR, pais, tipobarco, nomeempresabarco, certificacao]) AS label
    FROM f_viagem
    LEFT JOIN d_tempo ON d_tempo_chegada = idtempo
    LEFT JOIN localizacao ON d_localizacao_idlocalizacao = idlocalizacao
    LEFT JOIN barco ON d_barco_idbarco = idbarco
    LEFT JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
    LEFT JOIN condutor ON d_condutor_idcondutor = idcondutor
), indicators AS (
    SELECT data_set, ano, label, count(*) AS voyages,
           coalesce(sum(receita_taxas_eur), 0)::DECIMAL(22, 2) AS revenue_eur,
           coalesce(sum(num_contentores), 0)::BIGINT AS containers,
           coalesce(sum(peso_total_contentores_kg), 0)::DECIMAL(22, 3) AS weight_kg,
           avg(duracao_viagem_horas)::DOUBLE AS mean_hours,
           coalesce(sum(num_contentores), 0) / nullif(sum(teu_total), 0) AS containers_per_teu,
           count(*) FILTER (estado_mar IN (4, 5)) / nullif(count(estado_mar), 0) AS rough_share,
           count(estado_mar) / count(*) AS enriched_share
    FROM labelled
    GROUP BY data_set, ano, label
)
SELECT now.*, now.revenue_eur::DOUBLE / nullif(earlier.revenue_eur::DOUBLE, 0) AS year_on_year
FROM indicators now
LEFT JOIN indicators earlier
    ON earlier.data_set = now.data_set AND earlier.label IS NOT DISTINCT FROM now.label AND earlier.ano = now.ano - 1
