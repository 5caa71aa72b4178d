-- with _registry _points
SELECT p.series_id, p.point_ts AS last_ts, p.reading
FROM pts p JOIN kinds k USING (series_id) WHERE k.kind = 'gauge'
QUALIFY row_number() OVER (PARTITION BY p.series_id ORDER BY p.point_ts DESC, p.point_id DESC) = 1
