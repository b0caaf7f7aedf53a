FROM stored_attribution
UNION ALL BY NAME
SELECT user_id, visited_at, utm_source, utm_medium, utm_campaign
FROM {{first_touch_history}} ANTI JOIN stored_attribution USING (user_id)
