SELECT user_id, created_at, id,
  lead(id) OVER (PARTITION BY user_id ORDER BY created_at, id) AS next_id
FROM {{identified_events}}
