-- with _registry
, lives AS (SELECT *, least(coalesce(removed_at, TIMESTAMPTZ '2026-02-10 00:00:00+00'), TIMESTAMPTZ '2026-02-10 00:00:00+00') AS until
            FROM life WHERE added_at < TIMESTAMPTZ '2026-02-10 00:00:00+00'),
cuts AS (SELECT series_id, kind, added_at, removed_at, unnest([added_at, until]) AS ts FROM lives
         UNION ALL SELECT l.series_id, l.kind, added_at, removed_at, make_timestamptz(epoch_us(point_ts)) FROM lives l
         JOIN metric_points p ON p.series_id = l.series_id AND epoch_us(point_ts) BETWEEN epoch_us(added_at) AND epoch_us(until)),
gaps AS (SELECT *, lead(ts) OVER (PARTITION BY series_id, kind, added_at, removed_at ORDER BY ts) AS silent_to FROM cuts)
SELECT series_id, kind, ts AS silent_from, silent_to,
       silent_to = TIMESTAMPTZ '2026-02-10 00:00:00+00' AND (removed_at IS NULL OR removed_at > silent_to) AS ongoing
FROM gaps WHERE epoch_us(silent_to) - epoch_us(ts) > 86400000000
