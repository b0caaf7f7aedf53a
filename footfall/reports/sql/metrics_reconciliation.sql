WITH sides AS (
  SELECT * FROM {{daily_counts}}
  UNION ALL BY NAME
  SELECT metric_date AS date, nb_app_events AS app, nb_web_events AS web FROM stored_metrics
), totals AS (
  SELECT date, coalesce(max(nb_app_events), 0) AS nb_app_events,
    coalesce(max(nb_web_events), 0) AS nb_web_events, count(app) AS stored_rows,
    coalesce(sum(app), 0)::BIGINT AS stored_app, coalesce(sum(web), 0)::BIGINT AS stored_web
  FROM sides
  GROUP BY date
)
SELECT *,
  CASE WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows > 1 THEN 'repeated'
    ELSE CASE [nb_app_events, nb_web_events] WHEN [0, 0] THEN 'no_events'
      WHEN [stored_app, stored_web] THEN 'equal' WHEN [stored_web, stored_app] THEN 'swapped'
      ELSE 'outdated' END END AS status
FROM totals
