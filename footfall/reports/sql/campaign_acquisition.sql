SELECT *, new_users / sum(new_users) OVER (PARTITION BY date) AS share_of_day,
  sum(new_users) OVER (PARTITION BY utm_source, utm_medium, utm_campaign ORDER BY date)::BIGINT
    AS total_users
FROM (
  SELECT (visited_at AT TIME ZONE 'UTC')::DATE AS date, utm_source, utm_medium, utm_campaign,
    count(*) AS new_users
  FROM {{first_touch_history}}
  GROUP BY ALL
)
