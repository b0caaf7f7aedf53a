SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS date FROM stored_events
