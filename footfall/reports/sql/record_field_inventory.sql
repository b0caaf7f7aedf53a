SELECT feed, fetch_day, lower(name) AS field_name, count(*) AS occurrences,
  count(DISTINCT name) AS spellings, count(*) FILTER (value_type = 'null') AS null_values,
  count(*) FILTER (value_type NOT IN ('null', 'string')) AS non_text_values,
  field_name IN ('id', 'created_at', 'ip_address', 'device_id', 'user_id', 'uuid', 'event_type',
    'device_type', 'platform', 'event_properties', 'user_email', 'metadata') AS kept
FROM {{unnest_records}}
GROUP BY 1, 2, 3
