SELECT date, feed, id, created_at FROM {{landed_events}} SEMI JOIN {{landed_days}} USING (date)
