WITH event AS (FROM stored_events)
FROM {{counts_by_day}}
