WITH visits AS (
  SELECT *, tag_values[list_position(params, 'utm_id')] AS utm_id,
    [utm_campaign, utm_id, utm_medium, utm_source] AS tags
  FROM {{parsed_web}}
), migrated AS (
  SELECT user_id, created_at AS visited_at, utm_campaign, utm_id, utm_medium, utm_source
  FROM visits
  WHERE user_id IS NOT NULL AND list_count(tags) > 0
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, tags) = 1
)
SELECT user_id,
  CASE WHEN old_visited_at IS NULL THEN 'added' WHEN visited_at IS NULL THEN 'removed'
    WHEN visited_at <> old_visited_at THEN 'moved' ELSE 'kept' END AS change,
  old_visited_at, visited_at, utm_campaign, utm_id, utm_medium, utm_source
FROM (SELECT user_id, visited_at AS old_visited_at FROM {{first_touch_history}})
  FULL JOIN migrated USING (user_id)
