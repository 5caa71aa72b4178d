-- with _tokens
SELECT line_id, CAST(pos AS INTEGER) AS pos, word AS address,
       CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS BIGINT) AS running_total
FROM valid WHERE ok
