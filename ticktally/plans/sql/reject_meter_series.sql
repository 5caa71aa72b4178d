-- with _tokens
, marks AS (SELECT epoch_us(recv_ts) AS us FROM valid WHERE NOT ok),
bounds AS (SELECT (min(us) // 5000000) + 1 AS lo, CAST(ceil((max(us) + 10000000) / 5000000.0) AS BIGINT) AS hi FROM marks),
steps AS (SELECT unnest(range(lo, hi + 1)) AS s FROM bounds WHERE lo IS NOT NULL),
-- marks per step of 5 s; those of step s - 1 are the newest before the time of step s
per_step AS (SELECT us // 5000000 AS b, count(*) AS n FROM marks GROUP BY b)
SELECT make_timestamptz(s * 5000000) AS step_ts,
       CAST(sum(coalesce(n, 0)) OVER (ORDER BY s) AS BIGINT) AS count,
       sum(coalesce(n, 0)) OVER (ORDER BY s ROWS 1 PRECEDING) / 10.0 AS rate
FROM steps LEFT JOIN per_step ON b = s - 1
