WITH event AS (FROM {{dated_stored_events}} ANTI JOIN erasure_requests USING (user_id)),
attribution AS (FROM stored_attribution ANTI JOIN erasure_requests USING (user_id)),
changed AS (SELECT date FROM {{dated_stored_events}} SEMI JOIN erasure_requests USING (user_id)),
event_metrics AS (
  SELECT * FROM {{counts_by_day}} WHERE date IN (FROM changed)
  UNION ALL SELECT * FROM stored_metrics WHERE metric_date NOT IN (FROM changed)
)
FROM {{warehouse_snapshot}}
