-- This holds while no day has more rows than one file may.
SELECT date, 1 AS file_no, * EXCLUDE (feed, received_at, text, date, channel, payload)
FROM {{landed_events}}
