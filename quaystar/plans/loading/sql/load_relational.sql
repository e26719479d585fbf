-- uses: loadable_voyages
SELECT * FROM loadable_voyages ANTI JOIN f_viagem USING (idviagem)
