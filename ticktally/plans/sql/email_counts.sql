-- with _tokens
SELECT word AS address, CAST(count(*) AS BIGINT) AS total FROM valid WHERE ok GROUP BY 1
