-- uses: first_voyages
WITH sightings AS (
    SELECT record_no, datapartida, lower(rtrim(nomecondutor, ' ')) AS skipper, idadecondutor AS idade,
           lower(rtrim(certificacao, ' ')) AS certificacao
    FROM first_voyages
), flagged AS (
    SELECT *, idade IS DISTINCT FROM lag(idade) OVER career OR certificacao <> lag(certificacao) OVER career AS changed
    FROM sightings WHERE skipper <> ''
    WINDOW career AS (PARTITION BY skipper ORDER BY datapartida, record_no)
), numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY skipper ORDER BY datapartida, record_no))::INTEGER AS version
    FROM flagged
)
SELECT skipper, version, idade, certificacao, min(datapartida) AS valid_from,
       lead(min(datapartida)) OVER (PARTITION BY skipper ORDER BY version) AS valid_to, count(*) AS voyages
FROM numbered
GROUP BY skipper, version, idade, certificacao
