-- uses: flatten_vessel_company
SELECT idviagem, vessels.*, condutor.*
FROM viagem
JOIN flatten_vessel_company vessels ON barco_idbarco = idbarco
JOIN condutor ON condutor_idcondutor = idcondutor
