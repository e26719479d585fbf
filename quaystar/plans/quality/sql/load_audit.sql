-- uses: load_relational, first_voyages, sea_reports
WITH outcomes AS (
    SELECT 'relational' AS source,
           CASE WHEN idviagem IN (SELECT idviagem FROM f_viagem) THEN 'skipped'
                WHEN idviagem IN (SELECT idviagem FROM load_relational) THEN 'inserted'
                ELSE 'rejected'
           END AS outcome
    FROM voyage_extract
    UNION ALL
    SELECT 'voyage_feed',
           CASE WHEN voyage IN (SELECT idviagem FROM f_viagem) OR kept.record_no < r.record_no THEN 'skipped'
                WHEN kept.record_no = r.record_no THEN 'inserted'
                ELSE 'rejected'
           END
    FROM (
        SELECT record_no, if(regexp_full_match(idviagem, ' *[+-]?\d+ *'), TRY_CAST(idviagem AS BIGINT), NULL) AS voyage
        FROM voyage_feed
    ) r
    LEFT JOIN first_voyages kept ON kept.idviagem = voyage
    UNION ALL
    SELECT 'enrichment_feed',
           CASE WHEN idviagem IS NULL THEN 'rejected'
                WHEN idviagem IN (SELECT idviagem FROM f_viagem) THEN 'updated'
                ELSE 'unmatched'
           END
    FROM enrichment_feed LEFT JOIN sea_reports USING (record_no)
)
SELECT source, count(outcome) AS rows_read,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'unmatched') AS unmatched,
       count(*) FILTER (outcome = 'rejected') AS rejected
FROM (VALUES ('relational'), ('voyage_feed'), ('enrichment_feed')) sources (source)
LEFT JOIN outcomes USING (source)
GROUP BY source
