SELECT page_id, record_no, created_at_text, created_at FROM {{converted_records}}
