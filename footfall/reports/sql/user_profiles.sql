SELECT activity.*, visited_at, utm_source, utm_campaign
FROM (
  SELECT user_id, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at,
    count(DISTINCT date) AS active_days, count(*) FILTER (feed = 'web') AS web_rows,
    count(*) FILTER (feed = 'app') AS app_rows,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT device_id) AS devices,
    first(user_email ORDER BY created_at DESC, user_email) FILTER (user_email IS NOT NULL)
      AS user_email
  FROM {{landed_events}}
  WHERE user_id IS NOT NULL
  GROUP BY user_id
) AS activity
LEFT JOIN {{first_touch_history}} USING (user_id)
