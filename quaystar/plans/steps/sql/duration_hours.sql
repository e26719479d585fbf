SELECT idviagem, datapartida, datachegada, date_sub('hour', datapartida, datachegada) AS hours FROM viagem
