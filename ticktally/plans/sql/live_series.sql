-- with _registry
, ev_t AS (SELECT * FROM ev WHERE event_ts < TIMESTAMPTZ '2026-02-10 00:00:00+00'),
last_state AS (SELECT series_id, action, kind FROM ev_t
               WHERE kind IN ('counter', 'gauge', 'meter', 'histogram') AND action IN ('add', 'remove')
               QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY event_ts DESC, event_id DESC) = 1),
life_t AS (SELECT * FROM life WHERE added_at < TIMESTAMPTZ '2026-02-10 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY added_at DESC) = 1),
reg_t AS (SELECT * FROM ev_t WHERE action = 'add'
          QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT l.series_id, l.kind, l.added_at,
       array_to_string(list_transform(list_append(r.scope, r.metric_name),
                 lambda x: regexp_replace(x, '[^A-Za-z0-9:_]', '_', 'g')), '_') AS qualified_name
FROM last_state s JOIN life_t l USING (series_id) JOIN reg_t r USING (series_id)
WHERE s.action = 'add'
