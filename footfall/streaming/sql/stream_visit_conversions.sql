WITH visits AS (
  SELECT DISTINCT user_id, id AS visit_id, visited_at FROM {{tagged_web}}
  WHERE event_type = 'view' AND user_id IS NOT NULL
), purchases AS (
  SELECT user_id AS buyer, id AS purchase_id, created_at AS purchased_at FROM {{landed_events}}
  WHERE event_type = 'purchase'
)
SELECT * EXCLUDE (buyer)
FROM visits LEFT JOIN purchases
  ON user_id = buyer AND epoch_us(purchased_at) - epoch_us(visited_at) BETWEEN 0 AND 3599999999
QUALIFY row_number() OVER (PARTITION BY user_id, visit_id, visited_at
  ORDER BY purchased_at, purchase_id) = 1
