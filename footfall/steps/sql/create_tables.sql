SELECT 'event' AS table_name, count(*) AS row_count FROM stored_events
UNION ALL SELECT 'event_sequence', 0
UNION ALL SELECT 'event_metrics', count(*) FROM stored_metrics
UNION ALL SELECT 'attribution', count(*) FROM stored_attribution
