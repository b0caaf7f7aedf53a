-- The event_metrics of the rows that the enclosing statement calls `event`.
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date,
  count(coalesce(device_type, platform, event_properties)) AS nb_app_events,
  count(*) - nb_app_events AS nb_web_events
FROM event
GROUP BY 1
