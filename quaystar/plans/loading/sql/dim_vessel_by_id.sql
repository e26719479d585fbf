-- uses: load_relational
SELECT idbarco, nomebarco AS nome, tipobarco AS tipo, tamanhobarco AS tamanho, paisbarco AS pais, capacidadeteu,
       nomeempresabarco AS nomeempresa
FROM barco
JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
WHERE idbarco IN (SELECT d_barco_idbarco FROM load_relational EXCEPT SELECT d_barco_idbarco FROM f_viagem)
