SELECT row_number() OVER (ORDER BY created_at, id, feed) AS position, created_at, id, feed
FROM {{landed_events}}
