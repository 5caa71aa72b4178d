-- with _tokens
SELECT line_id, recv_ts, shard, line FROM lines
