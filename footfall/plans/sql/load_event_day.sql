SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
  event_properties, user_email, metadata
FROM (
  SELECT * FROM {{dated_stored_events}} WHERE date <> DATE '2021-05-10'
  UNION ALL BY NAME SELECT * FROM {{loadable_events}} WHERE date = DATE '2021-05-10'
)
