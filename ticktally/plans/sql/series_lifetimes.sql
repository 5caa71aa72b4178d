-- with _registry
SELECT series_id, added_at, removed_at, kind FROM life
