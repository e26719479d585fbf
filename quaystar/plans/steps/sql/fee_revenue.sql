-- uses: voyage_totals
SELECT idviagem, receita_taxas_eur FROM voyage_totals
