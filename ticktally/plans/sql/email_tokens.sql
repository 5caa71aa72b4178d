-- with _tokens
SELECT line_id, CAST(pos AS INTEGER) AS pos, shard, word AS address FROM valid WHERE ok
