SELECT page_id, record_no, id, created_at_text AS created_at, ip_address, device_id, user_id, uuid,
  event_type, device_type, platform, event_properties, user_email, metadata
FROM {{converted_records}}
