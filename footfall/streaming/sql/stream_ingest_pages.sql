SELECT * EXCLUDE (fetch_day, created_at_text, reason) FROM {{converted_records}}
WHERE reason IS NULL
