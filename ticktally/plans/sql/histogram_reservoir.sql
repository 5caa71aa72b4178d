-- with _registry _points
SELECT p.series_id, point_id, point_ts, value,
       CAST(row_number() OVER (PARTITION BY p.series_id ORDER BY point_ts DESC, point_id DESC) AS INTEGER) AS recency
FROM pts p JOIN kinds k USING (series_id)
WHERE k.kind = 'histogram' AND value IS NOT NULL
QUALIFY recency <= 500
