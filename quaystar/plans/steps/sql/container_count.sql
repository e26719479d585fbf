-- uses: voyage_totals
SELECT idviagem, num_contentores FROM voyage_totals
