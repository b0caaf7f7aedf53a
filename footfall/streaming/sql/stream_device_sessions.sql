WITH marked AS (
  SELECT *, coalesce(epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 1800000000, true)
    AS opens
  FROM web_events
  WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY created_at)
)
SELECT device_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
  count(*) - count(user_id) AS anonymous_events,
  count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY created_at) AS session_no
  FROM marked)
GROUP BY device_id, session_no
