-- shared CTEs: distinct events, latest adds, names, lifetimes
WITH ev AS (SELECT * FROM series_registry QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
reg AS (SELECT * FROM ev WHERE action = 'add'
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY event_ts DESC, event_id DESC) = 1),
names AS (SELECT series_id, kind, array_to_string(list_transform(list_append(scope, metric_name),
                 lambda x: regexp_replace(x, '[^A-Za-z0-9:_]', '_', 'g')), '_') AS qualified_name FROM reg),
kinds AS (SELECT series_id, kind FROM ev
          QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY event_ts DESC, event_id DESC) = 1),
st AS (SELECT *, coalesce(lag(action) OVER (PARTITION BY series_id ORDER BY event_ts, event_id) = 'add', false) AS live_before
       FROM ev WHERE kind IN ('counter', 'gauge', 'meter', 'histogram') AND action IN ('add', 'remove')),
life AS (SELECT s.series_id, s.event_ts AS added_at,
                (SELECT min(r.event_ts) FROM st r WHERE r.series_id = s.series_id AND r.action = 'remove'
                   AND (r.event_ts > s.event_ts OR (r.event_ts = s.event_ts AND r.event_id > s.event_id))) AS removed_at,
                s.kind
         FROM st s WHERE s.action = 'add' AND NOT s.live_before),
vars AS (SELECT r.series_id, n.qualified_name, unnest(map_entries(r.variables)) AS e
         FROM reg r JOIN names n USING (series_id)),
cand AS (SELECT series_id, regexp_replace(substring(e.key, 2, length(e.key) - 2), '[^A-Za-z0-9:_]', '_', 'g') AS label,
                e.value AS value, e.key AS raw_key FROM vars WHERE length(e.key) >= 2
         UNION ALL SELECT series_id, 'name', qualified_name, NULL FROM names),
ranked AS (SELECT *, row_number() OVER (PARTITION BY series_id, label ORDER BY raw_key DESC NULLS LAST) AS rk FROM cand)
