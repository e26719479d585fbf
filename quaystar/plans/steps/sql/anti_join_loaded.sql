SELECT * FROM viagem ANTI JOIN f_viagem USING (idviagem)
