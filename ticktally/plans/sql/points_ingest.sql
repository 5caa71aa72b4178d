SELECT DISTINCT point_id, series_id, point_ts, value, reading FROM metric_points
