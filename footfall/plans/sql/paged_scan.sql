WITH RECURSIVE counted AS MATERIALIZED (
  SELECT page_id, source_id, feed, fetch_day, request_offset, next_offset,
    len(records)::INT AS record_count
  FROM {{usable_pages}}
  QUALIFY page_id = max(page_id) OVER (PARTITION BY source_id, feed, fetch_day, request_offset)
), walked AS (
  SELECT *, [page_id] AS seen FROM counted WHERE request_offset IS NULL
  UNION ALL
  SELECT counted.*, list_append(seen, counted.page_id)
  FROM walked JOIN counted USING (source_id, feed, fetch_day)
  WHERE counted.request_offset = walked.next_offset AND NOT list_contains(seen, counted.page_id)
)
SELECT page_id, source_id, feed, fetch_day, len(seen)::INT AS page_no, record_count,
  bool_or(next_offset IS NULL) OVER (PARTITION BY source_id, feed, fetch_day) AS complete
FROM walked
