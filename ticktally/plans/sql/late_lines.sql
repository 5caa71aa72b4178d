SELECT line_id, recv_ts, newest_before,
       CAST((epoch_us(newest_before) - epoch_us(recv_ts)) // 1000 AS BIGINT) AS lag_ms
FROM (SELECT line_id, recv_ts,
             max(recv_ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM (SELECT DISTINCT line_id, recv_ts FROM text_lines))
WHERE epoch_us(recv_ts) < epoch_us(newest_before) - 10000000
