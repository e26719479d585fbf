-- uses: parse_dates
SELECT *, ((datachegada - datapartida) * 24)::DECIMAL(10, 2) AS hours FROM parse_dates
