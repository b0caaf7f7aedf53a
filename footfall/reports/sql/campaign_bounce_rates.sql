WITH marked AS (
  SELECT *, epoch_us(created_at) AS moment,
    coalesce(moment - lag(moment) OVER (PARTITION BY device_id ORDER BY moment) > 1800000000, true)
      AS opens
  FROM {{parsed_web}}
  WHERE device_id IS NOT NULL
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY moment) AS session_no FROM marked
), visits AS (
  SELECT first([utm_source, utm_medium] ORDER BY moment, id, utm_source, utm_medium) AS entry,
    count(DISTINCT id) = 1 AS bounced, bool_or(event_type = 'purchase') AS bought,
    max(moment) - min(moment) AS duration
  FROM numbered
  GROUP BY device_id, session_no
)
SELECT entry[1] AS utm_source, entry[2] AS utm_medium, count(*) AS sessions,
  avg(bounced::INT) AS bounce_rate, count(*) FILTER (bought) AS buying_sessions,
  avg(duration) / 1e6 AS mean_seconds
FROM visits
GROUP BY ALL
