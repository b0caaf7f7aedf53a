SELECT raw_value, count(*) AS occurrences, value FROM {{web_parameters}} GROUP BY ALL
