SELECT ip_address, count(*) AS events, count(DISTINCT device_id) AS devices,
  count(DISTINCT user_id) AS users, max(recent) AS peak_events,
  first(created_at ORDER BY recent DESC, created_at) AS peak_at, max(recent) >= 30 AS is_burst
FROM (
  SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY epoch_us(created_at)
                           RANGE 59999999 PRECEDING) AS recent
  FROM {{landed_events}}
  WHERE ip_address IS NOT NULL
)
GROUP BY ip_address
