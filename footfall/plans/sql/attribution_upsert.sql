SELECT * EXCLUDE (is_new, stored_rows),
  CASE WHEN stored_rows = 0 THEN 'inserted' WHEN is_new THEN 'replaced' ELSE 'kept' END AS action,
  stored_rows
FROM (
  SELECT *, count(*) FILTER (NOT is_new) OVER (PARTITION BY user_id) AS stored_rows
  FROM (
    SELECT *, false AS is_new FROM stored_attribution
    UNION ALL SELECT *, true FROM {{first_touch_history}}
  )
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visited_at, is_new,
  utm_campaign, utm_content, utm_device, utm_medium, utm_source, utm_term) = 1
