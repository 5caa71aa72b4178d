-- with _tokens
SELECT l.shard, CAST(count(t.word) - count(*) FILTER (WHERE t.ok) AS BIGINT) AS rejected
FROM lines l LEFT JOIN valid t USING (line_id)
GROUP BY l.shard
