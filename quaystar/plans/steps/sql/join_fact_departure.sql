SELECT idviagem, datacompleta, ano FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
