WITH stored AS (SELECT *, (visited_at AT TIME ZONE 'UTC')::DATE AS date FROM stored_attribution)
SELECT * EXCLUDE (date) FROM stored WHERE date <> DATE '2021-05-10'
UNION ALL
SELECT user_id, visited_at, COLUMNS('^utm_')
FROM {{tagged_web}}
ANTI JOIN (SELECT user_id FROM stored WHERE date < DATE '2021-05-10') USING (user_id)
WHERE date = DATE '2021-05-10' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, tags) = 1
