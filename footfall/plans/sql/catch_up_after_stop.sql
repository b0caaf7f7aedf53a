WITH run_days AS {{pending_days}}
FROM {{tables_after_runs}}
