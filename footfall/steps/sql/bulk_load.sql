WITH event AS (FROM stored_events UNION ALL BY NAME FROM {{loadable_events}})
FROM {{counts_by_day}}
