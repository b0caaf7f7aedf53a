-- Both feeds' deliveries, with the feed, UTC date, channel and JSON payload of each.
SELECT *,
  (created_at AT TIME ZONE 'UTC')::DATE AS date,
  if(coalesce(device_type, platform, event_properties) IS NULL, 'web', 'app') AS channel,
  CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS payload
FROM (
  SELECT *, 'web' AS feed, metadata AS text FROM web_events
  UNION ALL
  SELECT *, 'app', event_properties FROM app_events
)
