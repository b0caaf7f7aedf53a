SELECT grouping(date, channel, event_type)::INT AS level, date, channel, event_type,
  count(*) AS events,
  count(*) - count(user_id) AS anonymous_events, count(DISTINCT user_id) AS users,
  count(DISTINCT device_id) AS devices
FROM {{landed_events}}
GROUP BY CUBE (date, channel, event_type)
HAVING count(*) > 0
