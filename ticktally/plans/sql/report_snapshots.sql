-- with _registry _points _snapshots
SELECT lt.series_id, lt.tick, lt.type,
       CAST(CASE WHEN lt.type IN ('counter', 'meter') THEN cnt.count
                 WHEN lt.type = 'histogram' THEN coalesce(n, 0) END AS BIGINT) AS count,
       CASE WHEN lt.type = 'meter' THEN cnt.rate END AS rate,
       gg.reading, mn AS min, mx AS max, mean, CASE WHEN n = 1 THEN 0.0 ELSE sd END AS stddev,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.5 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p50,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.75 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p75,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.95 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p95,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.98 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p98,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.99 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p99,
       CASE WHEN n > 0 THEN xs[CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)] + (least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE) - CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)) * (xs[least(CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER) + 1, n)] - xs[CAST(floor(least(greatest(0.999 * (n + 1), 1.0), n::DOUBLE)) AS INTEGER)]) END AS p999
FROM lt LEFT JOIN cnt USING (series_id, k) LEFT JOIN gg USING (series_id, k) LEFT JOIN agg USING (series_id, k)
