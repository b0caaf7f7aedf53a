SELECT feed, member, value_type, count(*) AS row_count, min(date) AS first_date,
  max(date) AS last_date,
  count(DISTINCT date) AS days_seen, count(*) / min(objects) AS share,
  count(*) FILTER (value_type <> 'null') OVER (PARTITION BY feed, member) > 1 AS mixed_types
FROM {{payload_members}}
JOIN (SELECT feed, count(payload) AS objects FROM {{landed_events}} GROUP BY feed) USING (feed)
GROUP BY feed, member, value_type
