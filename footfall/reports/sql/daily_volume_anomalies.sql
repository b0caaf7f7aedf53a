WITH counted AS (
  SELECT series, date, count(id) AS row_count
  FROM (FROM {{landed_days}}, (VALUES ('app'), ('web'), ('tagged')) AS kinds(series))
  LEFT JOIN (
    SELECT feed AS series, date, id FROM {{landed_events}}
    UNION ALL SELECT 'tagged', date, id FROM {{tagged_web}}
  ) USING (series, date)
  GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, median(row_count) OVER week, NULL)::BIGINT AS baseline,
  CASE WHEN baseline IS NULL THEN 'unknown' WHEN 2 * row_count < baseline THEN 'low'
    WHEN row_count > 2 * baseline THEN 'high' ELSE 'normal' END AS status
FROM counted
WINDOW week AS (PARTITION BY series ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
