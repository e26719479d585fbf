-- uses: load_relational
SELECT idlocalizacao, cidade, pais
FROM localizacao
WHERE idlocalizacao IN (
    SELECT d_localizacao_idlocalizacao FROM load_relational
    EXCEPT
    SELECT d_localizacao_idlocalizacao FROM f_viagem
)
