SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM (FROM web_events UNION ALL FROM app_events)
QUALIFY row_number() OVER (PARTITION BY id
  ORDER BY received_at DESC, created_at, ip_address, device_id,
  user_id, uuid, event_type, device_type, platform, event_properties, user_email, metadata) = 1
