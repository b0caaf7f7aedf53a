SELECT feed, id, created_at, user_id FROM {{landed_events}} WHERE user_id IS NOT NULL
