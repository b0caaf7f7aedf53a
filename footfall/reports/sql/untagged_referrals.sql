SELECT lower(regexp_extract(referrer, '(?i)^https?://([a-z0-9.-]+)', 1)) AS referrer_host,
  count(*) AS views, count(*) FILTER (tag IS NULL) AS untagged_views,
  count(DISTINCT user_id) FILTER (tag IS NULL) AS untagged_users
FROM (SELECT *, coalesce(*COLUMNS('^utm_')) AS tag FROM {{parsed_web}})
WHERE event_type = 'view' AND referrer_host <> ''
GROUP BY referrer_host
HAVING untagged_views > 0
