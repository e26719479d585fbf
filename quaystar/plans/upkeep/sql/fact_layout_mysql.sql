SELECT COLUMNS(lambda name: NOT starts_with(name, 'd_')),
       d_tempo_partida AS d_tempo_idtempo, d_localizacao_idlocalizacao, d_tempo_chegada AS d_tempo_idtempo1,
       d_condutor_idcondutor, d_barco_idbarco
FROM f_viagem
