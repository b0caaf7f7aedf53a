-- Every purchase with each of its user's tagged visits of the seven days before, or with nulls.
WITH purchases AS MATERIALIZED (
  SELECT row_number() OVER () AS purchase_no, id, user_id, created_at AS purchased_at
  FROM {{landed_events}}
  WHERE event_type = 'purchase' AND user_id IS NOT NULL
), touches AS MATERIALIZED (
  SELECT row_number() OVER () AS touch_no, user_id AS visitor, id AS touch_id,
    created_at AS touched_at, tags, COLUMNS('^utm_')
  FROM {{tagged_web}}
)
FROM purchases LEFT JOIN touches
  ON user_id = visitor AND epoch_us(purchased_at) - epoch_us(touched_at) BETWEEN 0 AND 604800000000
