-- Each device's page views, with the page it moved from, if any.
SELECT page_path,
  if(lag(page_path) OVER w <> page_path
     AND epoch_us(created_at) - epoch_us(lag(created_at) OVER w) <= 1800000000,
     lag(page_path) OVER w, NULL) AS moved_from
FROM {{parsed_web}}
WHERE event_type = 'view' AND device_id IS NOT NULL AND path_is_string
WINDOW w AS (PARTITION BY device_id ORDER BY created_at, id, page_path)
