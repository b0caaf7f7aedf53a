WITH table_rows AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, key) AS holders
  FROM (
    SELECT 'event' AS table_name, id AS key, to_json(t) AS cells FROM {{landed_events}} AS t
    UNION ALL SELECT 'attribution', user_id, to_json(t) FROM stored_attribution AS t
    UNION ALL SELECT 'event_metrics', metric_date::VARCHAR, to_json(t) FROM stored_metrics AS t
  )
), rules AS (
  SELECT table_name, rule, unnest(columns) AS column_name
  FROM (VALUES
    ('event', 'not_null', ['id', 'created_at', 'ip_address', 'device_id', 'uuid', 'event_type']),
    ('event', 'primary_key', ['id']),
    ('attribution', 'not_null', ['user_id', 'visited_at']),
    ('attribution', 'primary_key', ['user_id']),
    ('event_metrics', 'not_null', ['metric_date', 'nb_app_events', 'nb_web_events']),
    ('event_metrics', 'primary_key', ['metric_date'])
  ) AS declared(table_name, rule, columns)
)
SELECT table_name, rule, column_name, count(bad_key) AS bad_rows,
  count(DISTINCT bad_key) AS bad_keys
FROM (
  SELECT *, if(if(rule = 'not_null', (cells ->> column_name) IS NULL, holders > 1), key, NULL)
    AS bad_key
  FROM rules LEFT JOIN table_rows USING (table_name)
)
GROUP BY ALL
