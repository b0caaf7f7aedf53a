-- The event_sequence of the rows that the enclosing statement calls `event`.
SELECT id, user_id, lag(id) OVER w AS previous_id, lead(id) OVER w AS next_id
FROM event
WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
