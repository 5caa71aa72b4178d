-- with _registry _points
SELECT k.series_id, CAST(coalesce(sum(p.value), 0) AS BIGINT) AS count
FROM kinds k LEFT JOIN pts p ON p.series_id = k.series_id AND p.value IS NOT NULL
WHERE k.kind = 'counter' GROUP BY 1
