-- Each row is first seen by one run, and a date was last loaded by the latest of its rows' runs.
WITH sightings AS MATERIALIZED (
  SELECT *, list_min([
    start FOR start IN
      ['2021-06-08 02:00:00Z', '2021-06-09 02:00:00Z', '2021-06-11 02:00:00Z']::TIMESTAMPTZ[]
    IF received_at < start AND created_at < start - INTERVAL 2 HOUR
  ]) AS seen_at
  FROM {{landed_events}}
  WHERE seen_at IS NOT NULL
), loads AS (
  SELECT date, max(seen_at) AS loaded_at FROM sightings
  GROUP BY date HAVING count(DISTINCT feed) = 2
), loaded AS (
  SELECT * EXCLUDE (text, date, channel, payload, seen_at) FROM sightings SEMI JOIN loads USING (date)
)
SELECT * FROM (
  WITH web_events AS (SELECT * EXCLUDE (feed) FROM loaded WHERE feed = 'web'),
  app_events AS (SELECT * EXCLUDE (feed) FROM loaded WHERE feed = 'app'),
  event AS {{loadable_events}},
  event_metrics AS {{counts_by_day}},
  attribution AS {{first_touch_history}}
  FROM {{warehouse_snapshot}}
) LEFT JOIN loads USING (date)
