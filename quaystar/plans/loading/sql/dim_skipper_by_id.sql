-- uses: load_relational
SELECT idcondutor, nomecondutor AS nome, if(md5('sexo:' || idcondutor) < '8', 'M', 'F') AS sexo,
       idadecondutor AS idade, certificacao
FROM condutor
WHERE idcondutor IN (
    SELECT d_condutor_idcondutor FROM load_relational EXCEPT SELECT d_condutor_idcondutor FROM f_viagem
)
