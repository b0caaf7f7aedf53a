SELECT page_id, record_no, feed, fetch_day, id, created_at_text, reason
FROM {{walked_records}}
WHERE reason IS NOT NULL
