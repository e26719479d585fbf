SELECT idviagem, status, cidade AS cidade_destino
FROM viagem JOIN localizacao ON localizacao_idlocalizacao1 = idlocalizacao
WHERE lower(cidade) = 'figfoz'
