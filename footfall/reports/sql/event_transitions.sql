SELECT event_type AS from_type, to_type, count(*) AS transitions, count(DISTINCT user_id) AS users,
  count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS probability,
  avg(gap) / 1e6 AS mean_gap_seconds
FROM (
  SELECT *, lead(event_type) OVER w AS to_type,
    epoch_us(lead(created_at) OVER w) - epoch_us(created_at) AS gap
  FROM {{landed_events}}
  WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id, event_type)
)
WHERE gap IS NOT NULL
GROUP BY event_type, to_type
