SELECT idbarco, nomebarco AS nome, tamanhobarco AS tamanho, capacidadeteu,
       if(tipo IS NULL, NULL, dense_rank() OVER (ORDER BY tipo NULLS LAST)) AS idtipo, tipo,
       if(pais IS NULL, NULL, dense_rank() OVER (ORDER BY pais NULLS LAST)) AS idpais, pais,
       if(nomeempresa IS NULL, NULL, dense_rank() OVER (ORDER BY nomeempresa NULLS LAST)) AS idempresa, nomeempresa
FROM (
    SELECT *, lower(rtrim(tipobarco, ' ')) AS tipo, lower(rtrim(paisbarco, ' ')) AS pais,
           lower(rtrim(nomeempresabarco, ' ')) AS nomeempresa
    FROM barco LEFT JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
    WHERE idbarco IN (SELECT d_barco_idbarco FROM f_viagem)
)
