SELECT label,
       CASE WHEN contains(lower(label), 'muito calmo') THEN 1
            WHEN contains(lower(label), 'calmo') THEN 2
            WHEN contains(lower(label), 'moderado') THEN 3
            WHEN contains(lower(label), 'agitado') THEN 4
            WHEN contains(lower(label), 'tempest') THEN 5
       END AS code,
       count(*) AS records,
       min(record_no) AS first_record_no
FROM (SELECT record_no, coalesce(estado_mar, '') AS label FROM enrichment_feed)
GROUP BY label
