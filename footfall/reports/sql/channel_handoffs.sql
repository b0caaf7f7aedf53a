SELECT date, from_feed, feed AS to_feed, count(*) AS handoffs, count(DISTINCT user_id) AS users,
  count(*) FILTER (gap <= 1800000000) AS quick_handoffs, median(gap) / 1e6 AS median_gap_seconds
FROM (
  SELECT *, lag(feed) OVER w AS from_feed,
    epoch_us(created_at) - epoch_us(lag(created_at) OVER w) AS gap
  FROM {{landed_events}}
  WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id, feed)
)
WHERE from_feed <> feed
GROUP BY ALL
