SELECT idviagem, receita_taxas_eur, num_contentores, peso_total_contentores_kg, teu_total, duracao_viagem_horas,
       estado_mar, distancia_km,
       nomebarco AS barco_nome, tipobarco AS barco_tipo, tamanhobarco AS barco_tamanho, paisbarco AS barco_pais,
       capacidadeteu AS barco_capacidadeteu, nomeempresabarco AS barco_nomeempresa,
       nomecondutor AS condutor_nome, idadecondutor AS condutor_idade, certificacao AS condutor_certificacao,
       cidade AS origem_cidade, pais AS origem_pais,
       p.datacompleta AS partida_data, p.dia AS partida_dia, p.mes AS partida_mes, p.ano AS partida_ano,
       p.trimestre AS partida_trimestre, p.semestre AS partida_semestre,
       c.datacompleta AS chegada_data, c.dia AS chegada_dia, c.mes AS chegada_mes, c.ano AS chegada_ano,
       c.trimestre AS chegada_trimestre, c.semestre AS chegada_semestre
FROM f_viagem
JOIN barco ON d_barco_idbarco = idbarco
JOIN condutor ON d_condutor_idcondutor = idcondutor
JOIN localizacao ON d_localizacao_idlocalizacao = idlocalizacao
JOIN d_tempo p ON d_tempo_partida = p.idtempo
JOIN d_tempo c ON d_tempo_chegada = c.idtempo
LEFT JOIN empresabarco ON empresabarco_idempresabarco = idempresabarco
