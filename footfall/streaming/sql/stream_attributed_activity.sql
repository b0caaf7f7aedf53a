WITH credits AS (
  SELECT user_id AS credited, visited_at, utm_source FROM stored_attribution
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visited_at, utm_source) = 1
)
SELECT date,
  CASE WHEN user_id IS NULL THEN 'anonymous' WHEN credited IS NULL THEN 'unattributed'
    ELSE 'attributed' END AS status,
  utm_source, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM {{landed_events}} LEFT JOIN credits ON user_id = credited AND visited_at <= created_at
GROUP BY ALL
