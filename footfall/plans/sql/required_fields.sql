SELECT feed, unnest(['id', 'created_at', 'ip_address', 'device_id', 'user_id', 'uuid'] || own)
  AS column_name
FROM (VALUES ('App events', ['device_type', 'platform']),
  ('Web events', ['user_email', 'metadata']))
  AS feeds(feed, own)
