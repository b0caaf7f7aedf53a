-- Records as typed events, with the reason to reject each, if there is one.
SELECT page_id, record_no, feed, fetch_day,
  texts[list_position(lowered, 'created_at')] AS created_at_text,
  texts[list_position(lowered, 'id')] AS id,
  CASE WHEN regexp_full_match(created_at_text,
      '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(created_at_text
      || if(regexp_matches(created_at_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                  AS TIMESTAMPTZ) END AS created_at,
  texts[list_position(lowered, 'ip_address')] AS ip_address,
  texts[list_position(lowered, 'device_id')] AS device_id,
  texts[list_position(lowered, 'user_id')] AS user_id,
  texts[list_position(lowered, 'uuid')] AS uuid,
  texts[list_position(lowered, 'event_type')] AS event_type,
  texts[list_position(lowered, 'device_type')] AS device_type,
  texts[list_position(lowered, 'platform')] AS platform,
  texts[list_position(lowered, 'event_properties')] AS event_properties,
  texts[list_position(lowered, 'user_email')] AS user_email,
  texts[list_position(lowered, 'metadata')] AS metadata,
  CASE WHEN created_at_text IS NULL THEN 'missing_time'
    WHEN created_at IS NULL THEN 'bad_time'
    WHEN (created_at AT TIME ZONE 'UTC')::DATE <> fetch_day THEN 'outside_day'
    WHEN NOT json_valid(metadata) OR NOT json_valid(event_properties) THEN 'bad_json' END AS reason
FROM {{page_records}}
