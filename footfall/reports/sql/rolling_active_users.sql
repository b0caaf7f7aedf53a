WITH active AS (
  SELECT DISTINCT user_id, date AS active_on, min(date) OVER (PARTITION BY user_id) AS first_on
  FROM {{landed_events}}
  WHERE user_id IS NOT NULL
)
SELECT date, count(DISTINCT user_id) FILTER (active_on = date) AS users_1d,
  count(DISTINCT user_id) FILTER (active_on > date - 7) AS users_7d,
  count(DISTINCT user_id) AS users_28d,
  count(DISTINCT user_id) FILTER (first_on = date) AS new_users
FROM {{landed_days}} LEFT JOIN active ON active_on BETWEEN date - 27 AND date
GROUP BY date
