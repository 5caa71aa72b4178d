-- with _registry
, cp AS (SELECT point_id, series_id, point_ts, value, count(*) AS copies FROM metric_points GROUP BY ALL)
SELECT cp.point_id, cp.series_id, CAST(cp.copies AS BIGINT) AS copies,
       CASE WHEN k.series_id IS NULL THEN 'unregistered'
            WHEN k.kind NOT IN ('counter', 'gauge', 'meter', 'histogram') THEN 'unsupported_kind'
            WHEN cp.value IS NULL AND k.kind <> 'gauge' THEN 'null_value'
            WHEN NOT EXISTS (SELECT 1 FROM life l WHERE l.series_id = cp.series_id AND l.added_at <= cp.point_ts
                             AND (l.removed_at IS NULL OR cp.point_ts < l.removed_at)) THEN 'outside_lifetime'
       END AS reason
FROM cp LEFT JOIN kinds k USING (series_id)
