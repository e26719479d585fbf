-- uses: voyage_totals
SELECT * FROM voyage_totals
