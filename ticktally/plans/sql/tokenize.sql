-- with _tokens
SELECT line_id, CAST(pos AS INTEGER) AS pos, recv_ts, shard, word FROM toks
