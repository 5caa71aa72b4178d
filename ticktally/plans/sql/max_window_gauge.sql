-- with _tokens
SELECT make_timestamptz(w * 10000000) AS window_start, window_max,
       CAST(greatest(max(window_max) OVER (ORDER BY w), 0) AS BIGINT) AS max_so_far
FROM (SELECT w, CAST(max(total) AS BIGINT) AS window_max
      FROM (SELECT epoch_us(recv_ts) // 10000000 AS w, word, count(*) AS total FROM toks GROUP BY 1, 2)
      GROUP BY w)
