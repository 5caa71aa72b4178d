WITH valid AS (SELECT * FROM reporter_settings
               WHERE bootstrap_servers IS NOT NULL AND interval_s IS NOT NULL AND interval_s > 0),
opts AS (SELECT setting_id, 'bootstrap.servers' AS option, bootstrap_servers AS value, 0 AS prio FROM valid
         UNION ALL
         SELECT setting_id, substring(e.key, 6) AS option, e.value, 1 AS prio
         FROM (SELECT setting_id, unnest(map_entries(props)) AS e FROM valid)
         WHERE starts_with(e.key, 'prop.'))
SELECT setting_id, option, value FROM opts
QUALIFY row_number() OVER (PARTITION BY setting_id, option ORDER BY prio DESC) = 1
