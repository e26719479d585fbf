SELECT * FROM viagem WHERE status = 'concluida'
