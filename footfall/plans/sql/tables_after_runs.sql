-- The four tables after the daily job has run for the enclosing statement's `run_days` in order.
WITH passed AS MATERIALIZED (
  SELECT fetch_day FROM {{check_fetched_batches}}
  WHERE fetch_day IN (FROM run_days)
  GROUP BY fetch_day HAVING bool_and(passed)
), landed AS MATERIALIZED (
  SELECT * FROM {{walked_records}} WHERE reason IS NULL AND fetch_day IN (FROM passed)
),
web_events AS (SELECT * EXCLUDE (feed) FROM landed WHERE feed = 'Web events'),
app_events AS (SELECT * EXCLUDE (feed) FROM landed WHERE feed = 'App events'),
event AS MATERIALIZED (
  SELECT * FROM {{dated_stored_events}} WHERE date NOT IN (FROM passed)
  UNION ALL BY NAME SELECT * FROM {{loadable_events}}
), event_metrics AS (
  SELECT * FROM {{counts_by_day}} WHERE date IN (FROM passed)
  UNION ALL SELECT * FROM stored_metrics WHERE metric_date NOT IN (FROM passed)
), kept AS (
  SELECT *, (visited_at AT TIME ZONE 'UTC')::DATE AS date FROM stored_attribution
  WHERE date NOT IN (FROM passed)
), attribution AS (
  SELECT * EXCLUDE (date) FROM kept
  UNION ALL
  SELECT user_id, visited_at, COLUMNS('^utm_') FROM {{tagged_web}} AS visit
  WHERE NOT EXISTS (FROM kept WHERE kept.user_id = visit.user_id AND kept.date < visit.date)
    AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, tags) = 1
)
FROM {{warehouse_snapshot}}
