-- Web rows with at least one of the six tags. `tags` sorts like the six columns, nulls last.
SELECT *, created_at AS visited_at,
  [utm_campaign, utm_content, utm_device, utm_medium, utm_source, utm_term] AS tags
FROM {{parsed_web}}
WHERE list_count(tags) > 0
