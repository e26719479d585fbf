-- uses: faultless_fields
SELECT record_no, strptime(datapartida, '%d/%m/%Y')::DATE AS datapartida,
       strptime(datachegada, '%d/%m/%Y')::DATE AS datachegada
FROM faultless_fields
