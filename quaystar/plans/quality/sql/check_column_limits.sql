-- uses: voyage_totals
WITH texts AS (
    SELECT 'barco' AS table_name, idbarco AS row_id, column_name, content
    FROM barco UNPIVOT (content FOR column_name IN (nomebarco, tipobarco, paisbarco))
    UNION ALL
    SELECT 'empresabarco', idempresabarco, 'nomeempresabarco', nomeempresabarco FROM empresabarco
    UNION ALL
    SELECT 'condutor', idcondutor, column_name, content
    FROM condutor UNPIVOT (content FOR column_name IN (nomecondutor, certificacao))
    UNION ALL
    SELECT 'localizacao', idlocalizacao, column_name, content
    FROM localizacao UNPIVOT (content FOR column_name IN (cidade, pais))
)
SELECT table_name, row_id, column_name, length(content)::DECIMAL(24, 3) AS found FROM texts WHERE length(content) > 512
UNION ALL
SELECT 'viagem', idviagem, 'receita_taxas_eur', receita_taxas_eur
FROM voyage_totals WHERE abs(receita_taxas_eur) >= 10000000000
UNION ALL
SELECT 'viagem', idviagem, 'peso_total_contentores_kg', peso_total_contentores_kg
FROM voyage_totals WHERE abs(peso_total_contentores_kg) >= 1000000000
