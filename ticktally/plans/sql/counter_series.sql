-- with _registry _points
SELECT k.series_id, t.tick, CAST(coalesce(sum(p.value), 0) AS BIGINT) AS count
FROM kinds k CROSS JOIN ticks t
LEFT JOIN pts p ON p.series_id = k.series_id AND p.value IS NOT NULL AND epoch_us(p.point_ts) < t.tick_us
WHERE k.kind = 'counter' GROUP BY 1, 2
