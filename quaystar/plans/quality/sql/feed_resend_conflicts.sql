-- uses: voyage_feed_typed
WITH worded AS (
    SELECT record_no, idviagem, receita_taxas_eur,
           wording <> first_value(wording) OVER (PARTITION BY idviagem ORDER BY record_no) AS differs
    FROM voyage_feed_typed
    JOIN (
        SELECT record_no, [coalesce(field, '') FOR field IN [
            datapartida, datachegada, taxa, numerocontentores, peso, capacidadeteu, nomebarco, tipobarco,
            nomecondutor, idadecondutor, certificacao, sexo, cidade_origem, pais_origem
        ]] AS wording
        FROM voyage_feed
    ) USING (record_no)
)
SELECT idviagem, count(*) AS records, min(record_no) AS first_record_no, max(record_no) AS last_record_no,
       count(*) FILTER (differs) AS differing_records,
       arg_min(receita_taxas_eur, record_no) AS first_revenue_eur,
       arg_max(receita_taxas_eur, record_no) AS last_revenue_eur
FROM worded
GROUP BY idviagem
HAVING count(*) > 1
