SELECT * FROM (
    SELECT idviagem,
           CASE WHEN status IS DISTINCT FROM 'concluida' THEN 'not_completed'
                WHEN d.idlocalizacao IS NULL THEN 'no_destination'
                WHEN lower(d.cidade) IS DISTINCT FROM 'figfoz' THEN 'other_destination'
                WHEN o.idlocalizacao IS NULL THEN 'no_origin'
                WHEN idbarco IS NULL THEN 'no_vessel'
                WHEN idempresabarco IS NULL THEN 'no_company'
                WHEN idcondutor IS NULL THEN 'no_skipper'
           END AS reason,
           status
    FROM viagem
    LEFT JOIN localizacao d ON localizacao_idlocalizacao1 = d.idlocalizacao
    LEFT JOIN localizacao o ON localizacao_idlocalizacao = o.idlocalizacao
    LEFT JOIN barco ON barco_idbarco = idbarco
    LEFT JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
    LEFT JOIN condutor ON condutor_idcondutor = idcondutor
)
WHERE reason IS NOT NULL
