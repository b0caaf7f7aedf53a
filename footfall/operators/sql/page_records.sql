-- One row per record of every usable page, with the names, texts and types of its fields.
SELECT *, if(json_type(record, '$.fields') = 'OBJECT', record -> 'fields', NULL) AS fields,
  json_keys(fields) AS names, [lower(name) FOR name IN json_keys(fields)] AS lowered,
  fields ->> '$.*' AS texts, json_type(fields, '$.*') AS types
FROM (
  SELECT page_id, generate_subscripts(records, 1)::INT AS record_no, feed, fetch_day,
    unnest(records) AS record
  FROM {{usable_pages}}
)
