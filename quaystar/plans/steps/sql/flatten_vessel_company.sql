SELECT idbarco, nomebarco, tamanhobarco, paisbarco, tipobarco, capacidadeteu, nomeempresabarco
FROM barco JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
