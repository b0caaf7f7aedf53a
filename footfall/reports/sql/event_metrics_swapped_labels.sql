SELECT date, count(*) FILTER (channel = 'web') AS nb_app_events,
  count(*) FILTER (channel = 'app') AS nb_web_events
FROM {{landed_events}}
GROUP BY date
