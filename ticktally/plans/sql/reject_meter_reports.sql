-- with _tokens
, ticks AS (SELECT unnest(range(epoch(TIMESTAMPTZ '2026-02-03 00:00:00+00')::BIGINT // 3600 + 1,
                                epoch(TIMESTAMPTZ '2026-02-10 00:00:00+00')::BIGINT // 3600 + 1)) AS k),
marks AS (SELECT epoch_us(recv_ts) AS us FROM valid WHERE NOT ok)
SELECT make_timestamptz(k * 3600 * 1000000) AS tick,
       CAST((SELECT count(*) FROM marks WHERE us < k * 3600 * 1000000) AS BIGINT) AS count,
       (SELECT count(*) FROM marks WHERE us < (k * 3600 // 5 * 5) * 1000000
                                     AND us >= (k * 3600 // 5 * 5) * 1000000 - 10000000) / 10.0 AS rate
FROM ticks
