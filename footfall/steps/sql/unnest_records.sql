SELECT * EXCLUDE (type),
  CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('UBIGINT', 'BIGINT',
    'DOUBLE') THEN 'number'
    ELSE lower(type) END AS value_type
FROM (
  SELECT page_id, record_no, feed, fetch_day, unnest(names) AS name, unnest(texts) AS value,
    unnest(types) AS type
  FROM {{page_records}}
)
