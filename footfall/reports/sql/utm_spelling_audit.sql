SELECT *, first(value) OVER (PARTITION BY tag, folded ORDER BY row_count DESC, value) AS usual_value
FROM (
  SELECT tag, value, lower(trim(replace(value, '+', ' '), ' ')) AS folded, count(*) AS row_count
  FROM {{tag_values}}
  GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY tag, folded) > 1
