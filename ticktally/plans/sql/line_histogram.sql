WITH n AS (SELECT CAST(least(count(DISTINCT line_id), 500) AS BIGINT) AS c FROM text_lines)
SELECT c AS count,
       CAST(CASE WHEN c > 0 THEN 1 END AS BIGINT) AS min, CAST(CASE WHEN c > 0 THEN 1 END AS BIGINT) AS max,
       CASE WHEN c > 0 THEN 1.0::DOUBLE END AS mean, CASE WHEN c > 0 THEN 0.0::DOUBLE END AS stddev,
       CASE WHEN c > 0 THEN 1.0::DOUBLE END AS p50, CASE WHEN c > 0 THEN 1.0::DOUBLE END AS p75,
       CASE WHEN c > 0 THEN 1.0::DOUBLE END AS p95, CASE WHEN c > 0 THEN 1.0::DOUBLE END AS p98,
       CASE WHEN c > 0 THEN 1.0::DOUBLE END AS p99, CASE WHEN c > 0 THEN 1.0::DOUBLE END AS p999
FROM n
