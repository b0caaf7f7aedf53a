WITH event AS (
  FROM {{dated_stored_events}} ANTI JOIN {{landed_days}} USING (date)
  UNION ALL BY NAME
  FROM {{loadable_events}} SEMI JOIN {{landed_days}} USING (date)
)
FROM {{counts_by_day}}
