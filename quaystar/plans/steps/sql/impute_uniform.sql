-- uses: voyage_feed_typed
SELECT record_no, nomebarco AS nome, round(70 + 330 * (('0x' || digest[:8])::BIGINT / 4294967296), 1) AS tamanho
FROM (
    SELECT *, md5(concat_ws(':', 'tamanho', lower(rtrim(nomebarco, ' ')), lower(rtrim(tipobarco, ' ')), capacidadeteu))
                  AS digest
    FROM voyage_feed_typed
)
