SELECT feed, name, lower(name) AS column_name, count(*) AS occurrences
FROM {{unnest_records}} GROUP BY ALL
