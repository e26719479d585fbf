-- uses: load_relational
SELECT f.* EXCLUDE (d_tempo_partida, d_tempo_chegada) REPLACE (
           coalesce(v.receita_taxas_eur, f.receita_taxas_eur) AS receita_taxas_eur,
           coalesce(v.num_contentores, f.num_contentores) AS num_contentores,
           coalesce(v.peso_total_contentores_kg, f.peso_total_contentores_kg) AS peso_total_contentores_kg
       ),
       CASE WHEN v.idviagem IS NULL THEN 'unchanged'
            WHEN v.receita_taxas_eur = f.receita_taxas_eur AND v.num_contentores = f.num_contentores
                 AND v.peso_total_contentores_kg = f.peso_total_contentores_kg THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM f_viagem f
LEFT JOIN loadable_voyages v ON f.idviagem = v.idviagem
UNION ALL
SELECT * EXCLUDE (data_partida, data_chegada), 'inserted' FROM load_relational
