-- with _registry _points
, g AS (SELECT k.series_id, t.tick, p.reading,
               row_number() OVER (PARTITION BY k.series_id, t.tick ORDER BY p.point_ts DESC NULLS LAST, p.point_id DESC NULLS LAST) AS rn
        FROM kinds k CROSS JOIN ticks t
        LEFT JOIN pts p ON p.series_id = k.series_id AND epoch_us(p.point_ts) < t.tick_us
        WHERE k.kind = 'gauge')
SELECT series_id, tick, reading FROM g WHERE rn = 1
