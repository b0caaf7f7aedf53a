WITH incoming AS MATERIALIZED (SELECT * EXCLUDE (received_at) FROM {{stream_event_upsert}}),
stored_ids AS (SELECT id, count(*) AS stored_rows FROM stored_events GROUP BY id),
identical AS (SELECT id FROM (FROM incoming INTERSECT FROM stored_events))
SELECT incoming.*,
  CASE WHEN stored_rows IS NULL THEN 'inserted'
    WHEN stored_rows = 1 AND id IN (FROM identical) THEN 'unchanged' ELSE 'updated' END AS action
FROM incoming LEFT JOIN stored_ids USING (id)
UNION ALL
SELECT *, 'kept' FROM stored_events ANTI JOIN incoming USING (id)
