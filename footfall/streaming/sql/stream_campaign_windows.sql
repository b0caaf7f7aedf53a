SELECT to_timestamp(900 * quarter) AS window_start, to_timestamp(900 * (quarter + 4)) AS window_end,
  utm_source, count(*) AS events, count(*) - count(user_id) AS anonymous_events
FROM (SELECT *, epoch_us(created_at) // 900000000 - unnest([0, 1, 2, 3]) AS quarter
  FROM {{tagged_web}})
GROUP BY ALL
