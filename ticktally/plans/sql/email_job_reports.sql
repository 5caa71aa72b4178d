-- with _tokens
, ticks AS (SELECT unnest(range(epoch(TIMESTAMPTZ '2026-02-03 00:00:00+00')::BIGINT // 3600 + 1,
                                epoch(TIMESTAMPTZ '2026-02-10 00:00:00+00')::BIGINT // 3600 + 1)) AS k),
shards AS (SELECT DISTINCT shard FROM lines),
rej AS (SELECT shard, epoch_us(recv_ts) AS us FROM valid WHERE NOT ok)
SELECT s.shard, make_timestamptz(k * 3600 * 1000000) AS tick, 'counter' AS type,
       CAST((SELECT count(*) FROM rej r WHERE r.shard = s.shard AND r.us < k * 3600 * 1000000) AS BIGINT) AS count
FROM shards s, ticks
