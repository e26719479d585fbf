-- uses: ambiguous_natural_keys
WITH retired AS (
    SELECT * FROM ambiguous_natural_keys WHERE member_id <> chosen_id
)
SELECT idviagem,
       coalesce(b.chosen_id, f.d_barco_idbarco) AS d_barco_idbarco,
       coalesce(c.chosen_id, f.d_condutor_idcondutor) AS d_condutor_idcondutor,
       coalesce(l.chosen_id, f.d_localizacao_idlocalizacao) AS d_localizacao_idlocalizacao,
       list_count([b.chosen_id, c.chosen_id, l.chosen_id])::INTEGER AS keys_changed,
       receita_taxas_eur
FROM f_viagem f
LEFT JOIN retired b ON b.dimension = 'd_barco' AND b.member_id = f.d_barco_idbarco
LEFT JOIN retired c ON c.dimension = 'd_condutor' AND c.member_id = f.d_condutor_idcondutor
LEFT JOIN retired l ON l.dimension = 'd_localizacao' AND l.member_id = f.d_localizacao_idlocalizacao
