WITH event AS {{landed_events}}
FROM {{counts_by_day}}
