SELECT record_no, sexo, upper(regexp_replace(sexo, '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g')) AS code
FROM voyage_feed
