WITH active AS MATERIALIZED (
  SELECT DISTINCT user_id AS actor, date_trunc('week', date)::DATE AS week FROM {{landed_events}}
), members AS (
  SELECT user_id, utm_source, date_trunc('week', visited_at AT TIME ZONE 'UTC')::DATE AS cohort_week
  FROM {{first_touch_history}}
), member_weeks AS (
  SELECT *, unnest(generate_series(0, (last_week - cohort_week) // 7))::INT AS week_no
  FROM members, (SELECT max(week) AS last_week FROM active)
)
SELECT cohort_week, utm_source, week_no, count(*) AS cohort_users, count(actor) AS active_users,
  count(actor) / count(*) AS retention
FROM member_weeks LEFT JOIN active ON actor = user_id AND week = cohort_week + 7 * week_no
GROUP BY ALL
