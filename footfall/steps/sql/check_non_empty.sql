SELECT feed, date, count(id) AS row_count, count(id) > 0 AS passed
FROM (FROM {{landed_days}}, (VALUES ('app'), ('web')) AS feeds(feed))
LEFT JOIN {{landed_events}} USING (feed, date)
GROUP BY ALL
