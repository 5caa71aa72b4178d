-- with _registry _points
SELECT k.series_id, t.tick, CAST(coalesce(sum(p.value), 0) AS BIGINT) AS count,
       coalesce(sum(p.value) FILTER (WHERE epoch_us(p.point_ts) >= (t.k * 3600 // 5 * 5) * 1000000 - 10000000
                                       AND epoch_us(p.point_ts) < (t.k * 3600 // 5 * 5) * 1000000), 0) / 10.0 AS rate
FROM kinds k CROSS JOIN ticks t
LEFT JOIN pts p ON p.series_id = k.series_id AND p.value IS NOT NULL AND epoch_us(p.point_ts) < t.tick_us
WHERE k.kind = 'meter' GROUP BY 1, 2
