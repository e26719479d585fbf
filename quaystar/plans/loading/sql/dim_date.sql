-- uses: minted_members
SELECT member_id AS idtempo, TRY_CAST(natural_key AS DATE) AS datacompleta,
       day(datacompleta)::INTEGER AS dia, month(datacompleta)::INTEGER AS mes, year(datacompleta)::INTEGER AS ano,
       quarter(datacompleta)::INTEGER AS trimestre, if(month(datacompleta) < 7, 1, 2) AS semestre
FROM minted_members
WHERE dimension = 'd_tempo'
