SELECT created_at, id, feed, user_id FROM {{landed_events}} ORDER BY created_at, id, feed
