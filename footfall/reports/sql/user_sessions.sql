WITH placed AS (
  SELECT *, row_number() OVER w AS place,
    coalesce(epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 1800000000, true) AS opens
  FROM {{landed_events}}
  WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
)
SELECT user_id, session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
  arg_min(id, place) AS first_id, arg_max(id, place) AS last_id,
  count(*) FILTER (feed = 'web') AS web_rows, count(*) FILTER (feed = 'app') AS app_rows,
  count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY place) AS session_no
  FROM placed)
GROUP BY ALL
