SELECT * EXCLUDE (feed, received_at, text, date, channel, payload), feed || '_events' AS feed_slug
FROM {{landed_events}}
WHERE date = DATE '2021-05-10'
