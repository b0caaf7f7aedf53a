SELECT strftime(fetch_day, '%Y%m%d/') || lower(regexp_replace(feed, '[^A-Za-z0-9]', '_', 'g'))
  AS batch,
  * EXCLUDE (page_id, record_no, feed, fetch_day, created_at_text, reason)
FROM {{walked_records}}
WHERE reason IS NULL
