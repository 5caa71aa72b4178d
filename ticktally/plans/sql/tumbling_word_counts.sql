-- with _tokens
SELECT make_timestamptz(w * 10000000) AS window_start,
       make_timestamptz(w * 10000000 + 10000000) AS window_end,
       word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT epoch_us(recv_ts) // 10000000 AS w, word FROM toks)
GROUP BY w, word
