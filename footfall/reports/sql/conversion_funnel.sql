WITH RECURSIVE steps(step, event_type) AS (
  VALUES (1, 'view'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')
), candidates AS MATERIALIZED (
  SELECT user_id, step, date, epoch_us(created_at) AS moment
  FROM {{landed_events}} JOIN steps USING (event_type)
  WHERE user_id IS NOT NULL
), reached AS (
  SELECT user_id, step, min(date) AS cohort_date, min(moment) AS entered, min(moment) AS moment
  FROM candidates WHERE step = 1 GROUP BY ALL
  UNION ALL
  SELECT user_id, later.step, cohort_date, entered, min(later.moment)
  FROM reached JOIN candidates AS later USING (user_id)
  WHERE later.step = reached.step + 1 AND later.moment > reached.moment
    AND later.moment < entered + 604800000000
  GROUP BY ALL
)
SELECT cohort_date, step, event_type, count(user_id) AS users,
  users / max(users) OVER (PARTITION BY cohort_date) AS share,
  avg(moment - entered) / 1e6 AS mean_seconds
FROM (FROM (SELECT DISTINCT cohort_date FROM reached), steps)
LEFT JOIN reached USING (cohort_date, step)
GROUP BY cohort_date, step, event_type
