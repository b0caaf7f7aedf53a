SELECT *,
  if(archived OR user_id IS NULL, NULL, lag(id) OVER w) AS previous_id,
  if(archived OR user_id IS NULL, NULL, lead(id) OVER w) AS next_id
FROM (SELECT created_at < TIMESTAMPTZ '2021-05-01 00:00:00Z' AS archived, * FROM stored_events)
WINDOW w AS (PARTITION BY archived, user_id ORDER BY created_at, id, ip_address, device_id, uuid,
  event_type, device_type, platform, event_properties, user_email, metadata)
