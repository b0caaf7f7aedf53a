SELECT id, created_at, feed, channel,
  concat_ws(',', if(device_type IS NULL, NULL, 'device_type'),
    if(platform IS NULL, NULL, 'platform'),
    if(event_properties IS NULL, NULL, 'event_properties')) AS filled_columns
FROM {{landed_events}}
WHERE channel <> feed
