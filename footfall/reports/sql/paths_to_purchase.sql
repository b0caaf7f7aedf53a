SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS rank, path,
  count(*) AS purchases, count(DISTINCT user_id) AS users
FROM (
  SELECT *, concat_ws('>', lag(event_type, 4) OVER w, lag(event_type, 3) OVER w,
    lag(event_type, 2) OVER w, lag(event_type) OVER w) AS path
  FROM {{landed_events}}
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id, event_type)
)
WHERE event_type = 'purchase'
GROUP BY path
QUALIFY rank <= 100
