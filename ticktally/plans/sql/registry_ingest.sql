SELECT event_id, series_id, event_ts, action, kind, scope, metric_name,
       to_json(map_from_entries(list_sort(map_entries(variables)))) AS variables
FROM series_registry QUALIFY row_number() OVER (PARTITION BY event_id) = 1
