-- uses: voyage_totals
SELECT idviagem, peso_total_contentores_kg FROM voyage_totals
