SELECT *, lag(id) OVER w AS previous_id, lead(id) OVER w AS next_id
FROM (SELECT DISTINCT id, user_id, created_at FROM {{landed_events}} WHERE user_id IS NOT NULL)
WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
