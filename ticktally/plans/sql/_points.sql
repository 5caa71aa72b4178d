, pts AS (SELECT DISTINCT point_id, series_id, point_ts, value, reading FROM metric_points),
ticks AS (SELECT k, make_timestamptz(k * 3600 * 1000000) AS tick, k * 3600 * 1000000 AS tick_us
          FROM (SELECT unnest(range(epoch(TIMESTAMPTZ '2026-02-03 00:00:00+00')::BIGINT // 3600 + 1,
                                    epoch(TIMESTAMPTZ '2026-02-10 00:00:00+00')::BIGINT // 3600 + 1)) AS k))
