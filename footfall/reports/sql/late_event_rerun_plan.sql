SELECT feed, date, count(*) AS row_count, count(*) FILTER (overdue >= 0) AS late_rows,
  count(DISTINCT id) - count(DISTINCT id) FILTER (overdue < 0) AS missed_ids,
  max(received_at) AS last_received_at,
  greatest(floor(max(overdue) / 86400e6) + 1, 0)::INT AS lookback_days,
  missed_ids > 0 AS needs_rerun
FROM (SELECT *, epoch_us(received_at) - epoch_us(date + INTERVAL 26 HOUR) AS overdue
  FROM {{landed_events}})
GROUP BY feed, date
