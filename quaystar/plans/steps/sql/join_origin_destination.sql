SELECT idviagem, origins.*, destinations.*
FROM viagem
JOIN localizacao origins (id_origem, cidade_origem, pais_origem) ON localizacao_idlocalizacao = id_origem
JOIN localizacao destinations (id_destino, cidade_destino, pais_destino) ON localizacao_idlocalizacao1 = id_destino
