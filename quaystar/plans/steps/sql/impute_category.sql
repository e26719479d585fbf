SELECT idcondutor, if(md5('sexo:' || idcondutor) < '8', 'M', 'F') AS sexo FROM condutor
