SELECT unnest(generate_series(DATE '2021-06-12', DATE '2021-06-17', INTERVAL 1 DAY))::DATE AS day
