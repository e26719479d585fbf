-- uses: minted_members
SELECT member_id AS idlocalizacao, cidade_origem AS cidade, pais_origem AS pais
FROM minted_members
JOIN first_voyages USING (record_no)
WHERE dimension = 'd_localizacao'
