SELECT id, created_at, user_id, COLUMNS('^utm_') FROM {{tagged_web}}
