SELECT source_id, feed, fetch_day, count(page_no)::INT AS pages_read,
  coalesce(sum(record_count), 0)::BIGINT AS records_read,
  arg_max(next_offset, page_no) AS resume_offset
FROM feed_pages
LEFT JOIN (SELECT page_id, page_no, record_count, complete FROM {{paged_scan}}) USING (page_id)
LEFT JOIN (SELECT page_id, next_offset FROM {{usable_pages}}) USING (page_id)
GROUP BY ALL
HAVING bool_or(complete) IS NOT true
