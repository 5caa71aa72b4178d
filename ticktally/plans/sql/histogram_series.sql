-- with _registry _points
, hs AS (SELECT series_id FROM kinds WHERE kind = 'histogram'),
res AS (SELECT h.series_id, t.tick, p.value FROM hs h CROSS JOIN ticks t
        JOIN pts p ON p.series_id = h.series_id AND p.value IS NOT NULL AND epoch_us(p.point_ts) < t.tick_us
        QUALIFY row_number() OVER (PARTITION BY h.series_id, t.tick ORDER BY p.point_ts DESC, p.point_id DESC) <= 500),
agg AS (SELECT series_id, tick, count(*) AS n, min(value) AS mn, max(value) AS mx, avg(value) AS mean,
              stddev_samp(value) AS sd, list(value::DOUBLE ORDER BY value) AS xs FROM res GROUP BY ALL)
SELECT h.series_id, t.tick, CAST(coalesce(n, 0) AS BIGINT) AS count, mn AS min, mx AS max, mean,
       CASE WHEN n = 1 THEN 0.0 ELSE sd END AS stddev,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p50,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p75,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p95,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p98,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p99,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p999
FROM hs h CROSS JOIN ticks t LEFT JOIN agg a ON a.series_id = h.series_id AND a.tick = t.tick
