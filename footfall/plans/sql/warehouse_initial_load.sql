WITH event AS MATERIALIZED (
  SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
    event_properties, user_email, metadata
  FROM {{loadable_events}}
), table_rows AS (
  SELECT 'event' AS table_name, to_json(t) AS cells FROM event AS t
  UNION ALL SELECT 'event_sequence', to_json(t) FROM {{links}} AS t
  UNION ALL SELECT 'event_metrics', to_json(t) FROM {{counts_by_day}} AS t
  UNION ALL SELECT 'attribution', to_json(t) FROM {{first_touch_history}} AS t
), declared AS (
  -- An exclamation mark stands for NOT NULL.
  SELECT table_name, unnest(string_split(columns, ' ')) AS definition,
    generate_subscripts(string_split(columns, ' '), 1)::INT AS position
  FROM (VALUES
    ('event', 'id! created_at! ip_address! device_id! user_id uuid! event_type! device_type '
      || 'platform event_properties user_email metadata'),
    ('event_sequence', 'id! user_id! previous_id next_id'),
    ('event_metrics', 'date! nb_app_events! nb_web_events!'),
    ('attribution', 'user_id! visited_at! utm_campaign utm_content utm_device utm_medium '
      || 'utm_source utm_term')
  ) AS tables(table_name, columns)
)
SELECT table_name, rtrim(definition, '!') AS column_name, position,
  ends_with(definition, '!') AS required, count(cells) AS row_count,
  count(cells ->> rtrim(definition, '!')) AS filled_count,
  count(DISTINCT cells ->> rtrim(definition, '!')) AS distinct_count
FROM declared LEFT JOIN table_rows USING (table_name)
GROUP BY table_name, definition, position
