FROM {{first_touch_history}} AS touch
WHERE NOT EXISTS (
  FROM stored_attribution AS stored
  WHERE stored.user_id = touch.user_id
    AND (stored.visited_at AT TIME ZONE 'UTC')::DATE < (touch.visited_at AT TIME ZONE 'UTC')::DATE
)
