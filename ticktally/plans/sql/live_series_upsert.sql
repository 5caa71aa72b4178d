-- with _registry
, last_state AS (SELECT series_id, action FROM st
                 QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY event_ts DESC, event_id DESC) = 1),
cur AS (SELECT * FROM life QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY added_at DESC) = 1),
lab AS (SELECT series_id, to_json(map_from_entries(list(struct_pack(k := label, v := value) ORDER BY label))) AS labels
        FROM ranked WHERE rk = 1 GROUP BY series_id)
SELECT c.series_id, c.kind, c.added_at, n.qualified_name, lab.labels
FROM last_state s JOIN cur c USING (series_id) JOIN names n USING (series_id) JOIN lab USING (series_id)
WHERE s.action = 'add'
