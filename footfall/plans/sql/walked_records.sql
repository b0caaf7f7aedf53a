SELECT * FROM {{converted_records}} WHERE page_id IN (SELECT page_id FROM {{paged_scan}})
