WITH usable AS (
  SELECT page_id,
    page_id = max(page_id) OVER (PARTITION BY source_id, feed, fetch_day, request_offset) AS counts
  FROM {{usable_pages}}
)
SELECT feed, fetch_day, count(*) AS responses, count(page_no) AS walked,
  count(*) FILTER (counts IS NULL) AS failed, count(*) FILTER (NOT counts) AS superseded,
  count(*) FILTER (counts AND page_no IS NULL) AS unreached
FROM feed_pages
LEFT JOIN usable USING (page_id)
LEFT JOIN (SELECT page_id, page_no FROM {{paged_scan}}) USING (page_id)
GROUP BY ALL
