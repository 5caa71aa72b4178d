-- with _tokens
SELECT line_id, CAST(pos AS INTEGER) AS pos, word, CAST(1 AS BIGINT) AS weight FROM toks
