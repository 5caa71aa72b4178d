-- with _registry
SELECT series_id, e.key AS raw_key, e.value AS value, 'too_short' AS outcome FROM vars WHERE length(e.key) < 2
UNION ALL
SELECT series_id, raw_key, value, 'overwritten' FROM ranked WHERE rk > 1 AND raw_key IS NOT NULL
