-- with _registry _points _snapshots
, addl AS (SELECT a.series_id, a.event_ts, a.event_id, a.variables,
                  array_to_string(list_transform(list_append(a.scope, a.metric_name),
                      lambda x: regexp_replace(x, '[^A-Za-z0-9:_]', '_', 'g')), '_') AS qualified_name
           FROM ev a WHERE a.action = 'add'),
at_tick AS (SELECT lt.series_id, lt.k, lt.tick, lt.type, a.event_id, a.variables, a.qualified_name FROM lt
            JOIN addl a ON a.series_id = lt.series_id AND a.event_ts < lt.tick
            QUALIFY row_number() OVER (PARTITION BY lt.series_id, lt.k ORDER BY a.event_ts DESC, a.event_id DESC) = 1),
lab AS (SELECT series_id, k, label, value FROM (
          SELECT series_id, k, label, value,
                 row_number() OVER (PARTITION BY series_id, k, label ORDER BY raw_key DESC NULLS LAST) AS rk
          FROM (SELECT series_id, k, regexp_replace(substring(e.key, 2, length(e.key) - 2), '[^A-Za-z0-9:_]', '_', 'g') AS label,
                       e.value AS value, e.key AS raw_key
                FROM (SELECT series_id, k, unnest(map_entries(variables)) AS e FROM at_tick) WHERE length(e.key) >= 2
                UNION ALL SELECT series_id, k, 'name', qualified_name, NULL FROM at_tick)) WHERE rk = 1)
SELECT t.series_id, t.tick, (SELECT cluster FROM reporter_settings WHERE setting_id = 133) AS cluster, t.type,
       (SELECT value FROM lab WHERE lab.series_id = t.series_id AND lab.k = t.k AND label = 'name') AS name,
       (SELECT value FROM lab WHERE lab.series_id = t.series_id AND lab.k = t.k AND label = 'host') AS host,
       CAST(t.k * 3600 * 1000 AS BIGINT) AS time_stamp,
       coalesce((SELECT to_json(map_from_entries(list(struct_pack(k := label, v := value) ORDER BY label)))
                 FROM lab WHERE lab.series_id = t.series_id AND lab.k = t.k AND label NOT IN ('name', 'host')), '{}') AS metric
FROM at_tick t
