SELECT id, user_id, purchased_at, touch_id, touched_at, COLUMNS('^utm_')
FROM {{purchase_touches}}
QUALIFY row_number() OVER (PARTITION BY purchase_no ORDER BY touched_at DESC, touch_id, tags) = 1
