WITH run_days AS (SELECT DATE '2021-06-12')
FROM {{tables_after_runs}}
