-- with _registry
, cp AS (SELECT event_id, count(*) AS copies FROM series_registry GROUP BY 1)
SELECT e.event_id, e.series_id, CAST(cp.copies AS BIGINT) AS copies,
       CASE WHEN e.kind IS NULL OR e.kind NOT IN ('counter', 'gauge', 'meter', 'histogram') THEN 'unsupported_kind'
            WHEN e.action IS NULL OR e.action NOT IN ('add', 'remove') THEN 'unknown_action'
            WHEN e.action = 'add' THEN CASE WHEN s.live_before THEN 'relabels' ELSE 'starts' END
            ELSE CASE WHEN s.live_before THEN 'ends' ELSE 'no_op_remove' END END AS outcome
FROM ev e JOIN cp USING (event_id) LEFT JOIN st s USING (event_id)
