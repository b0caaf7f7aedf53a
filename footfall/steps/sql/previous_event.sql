SELECT user_id, created_at, id,
  lag(id) OVER (PARTITION BY user_id ORDER BY created_at, id) AS previous_id
FROM {{identified_events}}
