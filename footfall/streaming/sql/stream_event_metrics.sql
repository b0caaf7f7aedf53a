FROM {{event_metrics}}
