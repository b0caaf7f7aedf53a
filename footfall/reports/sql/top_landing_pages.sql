SELECT utm_source,
  row_number() OVER (PARTITION BY utm_source ORDER BY count(*) DESC, page_path)::INT AS rank,
  page_path, count(*) AS views, count(DISTINCT device_id) AS devices,
  count(*) / sum(count(*)) OVER (PARTITION BY utm_source) AS share
FROM {{parsed_web}}
WHERE event_type = 'view' AND utm_source IS NOT NULL AND page_path IS NOT NULL
GROUP BY utm_source, page_path
QUALIFY rank <= 5
