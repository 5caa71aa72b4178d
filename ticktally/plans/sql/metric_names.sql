-- with _registry
SELECT series_id, kind, qualified_name FROM names
