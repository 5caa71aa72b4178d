-- with _tokens
SELECT word, CAST(count(*) AS BIGINT) AS total FROM toks GROUP BY 1
