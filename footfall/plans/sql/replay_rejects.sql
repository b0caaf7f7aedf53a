WITH rejected AS (
  SELECT *, record ->> 'createdTime' AS stored_text,
    CASE WHEN regexp_full_match(stored_text,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
      THEN try_cast(stored_text || if(regexp_matches(stored_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                    AS TIMESTAMPTZ) END AS stored_at,
    coalesce(created_at, stored_at) AS repaired_at
  FROM {{walked_records}} JOIN {{page_records}} USING (page_id, record_no, feed, fetch_day)
  WHERE reason IS NOT NULL
)
SELECT page_id, record_no, id IS NOT NULL AND repaired_at IS NOT NULL AS recovered,
  created_at IS NULL AND stored_at IS NOT NULL AS time_replaced,
  coalesce(NOT json_valid(metadata) OR NOT json_valid(event_properties), false) AS json_cleared,
  if(recovered, strftime(repaired_at AT TIME ZONE 'UTC', '%Y%m%d/')
    || lower(regexp_replace(feed, '[^A-Za-z0-9]', '_', 'g')), NULL) AS batch,
  id, repaired_at AS created_at, ip_address, device_id, user_id, uuid, event_type, device_type,
  platform, if(json_valid(event_properties), event_properties, NULL) AS event_properties,
  user_email, if(json_valid(metadata), metadata, NULL) AS metadata
FROM rejected
