SELECT feed, fetch_day, fetch_day + 1 AS next_day, strftime(fetch_day, '%Y%m%d') AS day_label,
  lower(regexp_replace(feed, '[^A-Za-z0-9]', '_', 'g')) AS feed_slug, count(*) AS pages
FROM feed_pages
GROUP BY ALL
