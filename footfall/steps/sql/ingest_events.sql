SELECT feed, fetch_day, record_count, count(page_id) - count(reason) AS landed,
  count(reason) AS rejected, passed
FROM {{check_fetched_batches}} LEFT JOIN {{walked_records}} USING (feed, fetch_day)
GROUP BY ALL
