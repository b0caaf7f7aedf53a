SELECT unnest(generate_series(DATE '2021-05-01', DATE '2021-06-11', INTERVAL 1 DAY))::DATE AS date
