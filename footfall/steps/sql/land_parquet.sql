SELECT date, feed || '_events' AS feed_slug, count(*) AS row_count
FROM {{landed_events}} GROUP BY ALL
