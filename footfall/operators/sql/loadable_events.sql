-- The deliveries that have every value the event table requires.
SELECT * FROM {{landed_events}}
WHERE id IS NOT NULL AND ip_address IS NOT NULL AND device_id IS NOT NULL AND uuid IS NOT NULL
  AND event_type IS NOT NULL
