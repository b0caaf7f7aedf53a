SELECT feed, date, count(*) AS day_rows, count(*) FILTER (NOT is_lost) AS strict_rows,
  count(*) FILTER (is_lost) AS lost_rows, count(DISTINCT user_id) FILTER (is_lost) AS lost_users
FROM (SELECT *, (created_at AT TIME ZONE 'UTC') = date::TIMESTAMP AS is_lost FROM {{landed_events}})
GROUP BY ALL
