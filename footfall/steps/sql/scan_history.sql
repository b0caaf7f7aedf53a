SELECT DISTINCT user_id FROM stored_attribution
WHERE visited_at < TIMESTAMPTZ '2021-05-10 00:00:00+00'
