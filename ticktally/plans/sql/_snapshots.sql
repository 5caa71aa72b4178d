, lt AS (SELECT l.series_id, l.kind AS type, t.k, t.tick, t.tick_us FROM life l
         JOIN ticks t ON l.added_at < t.tick AND (l.removed_at IS NULL OR l.removed_at >= t.tick)),
cnt AS (SELECT lt.series_id, lt.k, coalesce(sum(p.value), 0) AS count,
               coalesce(sum(p.value) FILTER (WHERE epoch_us(p.point_ts) >= (lt.k * 3600 // 5 * 5) * 1000000 - 10000000
                                               AND epoch_us(p.point_ts) < (lt.k * 3600 // 5 * 5) * 1000000), 0) / 10.0 AS rate
        FROM lt LEFT JOIN pts p ON p.series_id = lt.series_id AND p.value IS NOT NULL AND epoch_us(p.point_ts) < lt.tick_us
        WHERE lt.type IN ('counter', 'meter') GROUP BY 1, 2),
gg AS (SELECT series_id, k, reading FROM (
         SELECT lt.series_id, lt.k, p.reading,
                row_number() OVER (PARTITION BY lt.series_id, lt.k ORDER BY p.point_ts DESC NULLS LAST, p.point_id DESC NULLS LAST) AS rn
         FROM lt LEFT JOIN pts p ON p.series_id = lt.series_id AND epoch_us(p.point_ts) < lt.tick_us
         WHERE lt.type = 'gauge') WHERE rn = 1),
res AS (SELECT lt.series_id, lt.k, p.value FROM lt
        JOIN pts p ON p.series_id = lt.series_id AND p.value IS NOT NULL AND epoch_us(p.point_ts) < lt.tick_us
        WHERE lt.type = 'histogram'
        QUALIFY row_number() OVER (PARTITION BY lt.series_id, lt.k ORDER BY p.point_ts DESC, p.point_id DESC) <= 500),
agg AS (SELECT series_id, k, count(*) AS n, min(value) AS mn, max(value) AS mx, avg(value) AS mean,
               stddev_samp(value) AS sd, list(value::DOUBLE ORDER BY value) AS xs FROM res GROUP BY ALL)
