-- with _registry
SELECT series_id, label, value, raw_key FROM ranked WHERE rk = 1
