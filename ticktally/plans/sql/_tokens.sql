-- shared CTEs (prefix of the text queries): distinct lines and their tokens
WITH lines AS (SELECT DISTINCT line_id, recv_ts, shard, line FROM text_lines),
toks AS (
  SELECT line_id, recv_ts, shard, unnest(arr) AS word, generate_subscripts(arr, 1) - 1 AS pos
  FROM (SELECT *, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS arr
        FROM lines WHERE line IS NOT NULL)
),
valid AS (
  SELECT *, regexp_full_match(word, '\w+([-+.]\w+)*@\w+([-.]\w+)*\.\w+([-.]\w+)*') AS ok FROM toks
)
