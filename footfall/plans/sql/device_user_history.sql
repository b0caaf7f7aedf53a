WITH sightings AS (
  SELECT *, user_id IS DISTINCT FROM lag(user_id)
    OVER (PARTITION BY device_id ORDER BY created_at, id, user_id) AS opens
  FROM (SELECT DISTINCT device_id, created_at, id, user_id FROM {{landed_events}})
  WHERE device_id IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (opens)
    OVER (PARTITION BY device_id ORDER BY created_at, id, user_id) AS version
  FROM sightings
)
SELECT device_id, version, user_id, min(created_at) AS valid_from,
  lead(min(created_at)) OVER (PARTITION BY device_id ORDER BY version) AS valid_to,
  max(created_at) AS last_seen_at, count(*) AS events
FROM numbered
GROUP BY device_id, version, user_id
