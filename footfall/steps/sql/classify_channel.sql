SELECT feed, id, created_at, channel FROM {{landed_events}}
