SELECT user_id, visited_at, COLUMNS('^utm_') FROM {{tagged_web}} WHERE user_id IS NOT NULL
