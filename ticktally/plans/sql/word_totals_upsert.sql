-- with _tokens
SELECT word, CAST(count(*) AS BIGINT) AS total, max(CAST(timezone('UTC', recv_ts) AS DATE)) AS last_date
FROM toks GROUP BY word
