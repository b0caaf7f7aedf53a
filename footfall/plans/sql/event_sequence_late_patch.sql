WITH before AS (
  WITH event AS (FROM {{landed_events}} WHERE received_at < TIMESTAMPTZ '2021-06-10 02:00:00+00')
  FROM {{links}}
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS change
FROM (SELECT *, -1 AS sign FROM before UNION ALL SELECT *, 1 FROM {{event_sequence}})
GROUP BY ALL
HAVING change <> 0
