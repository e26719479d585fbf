-- uses: first_voyages
-- The records that a feed load inserts into the stored warehouse.
SELECT * FROM first_voyages ANTI JOIN f_viagem USING (idviagem)
