SELECT feed, * EXCLUDE (feed, received_at, text, date, channel, payload) FROM {{landed_events}}
