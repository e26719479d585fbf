-- The facts from which stratified_fact_sample draws.
SELECT idviagem, ano, estado_mar, receita_taxas_eur FROM f_viagem JOIN d_tempo ON d_tempo_partida = idtempo
