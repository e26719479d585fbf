-- uses: minted_members
WITH uses AS (
    SELECT unnest(['d_barco', 'd_condutor', 'd_localizacao']) AS dimension,
           unnest([barco_idbarco, condutor_idcondutor, localizacao_idlocalizacao]) AS member_id
    FROM viagem
)
SELECT dimension, member_id,
       CASE dimension WHEN 'd_barco' THEN nomebarco WHEN 'd_condutor' THEN nomecondutor ELSE cidade_origem END
           AS feed_name,
       name AS source_name, coalesce(voyages, 0) AS voyages_at_risk
FROM minted_members
JOIN keyed_members USING (dimension, member_id)
JOIN first_voyages USING (record_no)
LEFT JOIN (SELECT *, count(*) AS voyages FROM uses GROUP BY ALL) USING (dimension, member_id)
