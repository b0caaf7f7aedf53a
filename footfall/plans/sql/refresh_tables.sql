WITH faults AS (
  SELECT day, feed, nullif(concat_ws(', ',
    if(coalesce(record_count, 0) = 0, 'no records', 'missing ' || nullif(missing_columns, '')),
    nullif(broken_walks, 0) || ' broken walk(s)'), '') AS fault
  FROM (FROM {{pending_days}}, (VALUES ('App events'), ('Web events')) AS feeds(feed))
  LEFT JOIN (SELECT *, fetch_day AS day FROM {{check_fetched_batches}}) USING (feed, day)
)
SELECT day, if(count(fault) = 0, 'done', 'refused') AS status,
  string_agg(feed || ': ' || fault, '; ' ORDER BY feed) AS reason
FROM faults
GROUP BY day
