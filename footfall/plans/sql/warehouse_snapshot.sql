-- Every row of the enclosing statement's `event`, `event_metrics` and `attribution`, and the links.
SELECT table_name, id, user_id, created_at, event_type, previous_id, next_id, date,
  nb_app_events, nb_web_events, visited_at, COLUMNS('^utm_')
FROM (
  SELECT 'event' AS table_name, id, user_id, created_at, event_type FROM event
  UNION ALL BY NAME SELECT 'event_sequence' AS table_name, * FROM {{links}}
  UNION ALL BY NAME SELECT 'event_metrics' AS table_name, * FROM event_metrics
  UNION ALL BY NAME SELECT 'attribution' AS table_name, * FROM attribution
)
