SELECT feed, fetch_day, column_name, count(record_no) AS record_count,
  count(*) FILTER (list_contains(lowered, column_name)) AS sent_count, sent_count > 0 AS passed
FROM (FROM {{required_fields}} UNION ALL SELECT 'App events', 'event_type')
  CROSS JOIN (SELECT DISTINCT fetch_day FROM feed_pages)
  LEFT JOIN {{page_records}} USING (feed, fetch_day)
GROUP BY feed, fetch_day, column_name
