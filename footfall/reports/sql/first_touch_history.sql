SELECT user_id, visited_at, COLUMNS('^utm_')
FROM {{tagged_web}}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, tags) = 1
