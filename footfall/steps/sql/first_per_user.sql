SELECT user_id, created_at, id, feed, event_type, count(*) OVER (PARTITION BY user_id) AS events
FROM {{landed_events}}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, feed, event_type) = 1
