WITH expected AS (
  SELECT lower(feed[:3]) AS feed, date, column_name FROM {{required_fields}}, {{landed_days}}
), counted AS (
  SELECT feed, date, column_name, count(cells) AS row_count,
    count(cells ->> column_name) AS filled_count
  FROM expected
  LEFT JOIN (SELECT feed, date, to_json(e) AS cells FROM {{landed_events}} AS e) USING (feed, date)
  GROUP BY ALL
)
SELECT *, row_count > 0 AS batch_ok, bool_and(row_count > 0) OVER (PARTITION BY date) AS day_ok
FROM counted
