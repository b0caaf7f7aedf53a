WITH visits AS MATERIALIZED (FROM {{tagged_web}} WHERE user_id IS NOT NULL),
actual AS (
  FROM visits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, tags) = 1
), on_time AS (
  FROM visits WHERE epoch_us(received_at) < epoch_us(date + INTERVAL 26 HOUR)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, tags) = 1
)
SELECT user_id, actual.visited_at, actual.utm_source, actual.utm_campaign,
  on_time.visited_at AS on_time_visited_at, on_time.utm_source AS on_time_utm_source,
  on_time.utm_campaign AS on_time_utm_campaign
FROM actual LEFT JOIN on_time USING (user_id)
WHERE actual.visited_at IS DISTINCT FROM on_time.visited_at
  OR actual.tags IS DISTINCT FROM on_time.tags
