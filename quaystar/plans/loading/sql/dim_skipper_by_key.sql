-- uses: minted_members
SELECT member_id AS idcondutor, nomecondutor AS nome, sexo, idadecondutor AS idade, certificacao
FROM minted_members
JOIN first_voyages USING (record_no)
WHERE dimension = 'd_condutor'
