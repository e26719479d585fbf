-- uses: first_voyages
SELECT idviagem, record_no, nomebarco, receita_taxas_eur FROM first_voyages
