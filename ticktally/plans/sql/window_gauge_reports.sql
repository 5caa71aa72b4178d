-- with _tokens
, ticks AS (SELECT unnest(range(epoch(TIMESTAMPTZ '2026-02-03 00:00:00+00')::BIGINT // 3600 + 1,
                                epoch(TIMESTAMPTZ '2026-02-10 00:00:00+00')::BIGINT // 3600 + 1)) AS k),
wt AS (SELECT epoch_us(recv_ts) // 10000000 AS w, word, count(*) AS total FROM toks GROUP BY 1, 2)
SELECT make_timestamptz(k * 3600 * 1000000) AS tick,
       CAST(coalesce((SELECT max(total) FROM wt WHERE (w + 1) * 10000000 <= k * 3600 * 1000000), 0) AS BIGINT) AS value
FROM ticks
