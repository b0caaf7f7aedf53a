SELECT page_id, record_no, column_name,
  CASE WHEN json_valid(text) THEN json(text)::VARCHAR END AS json_value
FROM (UNPIVOT {{converted_records}} ON event_properties, metadata INTO NAME column_name VALUE text)
