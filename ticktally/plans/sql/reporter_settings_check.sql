SELECT setting_id,
       bootstrap_servers IS NOT NULL AND interval_s IS NOT NULL AND interval_s > 0 AS valid,
       CASE WHEN bootstrap_servers IS NULL THEN 'missing_servers'
            WHEN interval_s IS NULL OR interval_s <= 0 THEN 'bad_interval' END AS problem
FROM reporter_settings
