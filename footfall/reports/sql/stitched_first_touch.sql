WITH claimed AS (
  SELECT *, coalesce(user_id, (
    SELECT first(later.user_id ORDER BY later.created_at, later.user_id)
    FROM web_events AS later
    WHERE later.device_id = visit.device_id AND later.user_id IS NOT NULL
      AND epoch_us(later.created_at) - epoch_us(visit.created_at) BETWEEN 0 AND 2592000000000
  )) AS owner
  FROM {{tagged_web}} AS visit
)
SELECT owner AS user_id, visited_at, COLUMNS('^utm_'), claimed.user_id IS NULL AS stitched
FROM claimed
WHERE owner IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner ORDER BY created_at, id, tags, stitched) = 1
