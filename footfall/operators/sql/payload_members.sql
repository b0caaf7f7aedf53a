-- One row per delivery and top-level JSON member; a repeated name keeps its last value.
SELECT feed, id, date, member, json, json ->> '$' AS value,
  CASE json_type(json) WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number'
    WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
    ELSE lower(json_type(json)) END AS value_type
FROM (
  SELECT feed, id, date, names, unnest(names) AS member, unnest(payload -> '$.*') AS json,
    generate_subscripts(names, 1) AS place
  FROM (SELECT *, json_keys(payload) AS names FROM {{landed_events}})
)
WHERE NOT list_contains(names[place + 1:], member)
