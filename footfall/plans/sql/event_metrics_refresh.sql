SELECT * FROM {{event_metrics}} WHERE date BETWEEN DATE '2021-05-01' AND DATE '2021-06-11'
UNION ALL
SELECT * FROM stored_metrics WHERE metric_date NOT BETWEEN DATE '2021-05-01' AND DATE '2021-06-11'
