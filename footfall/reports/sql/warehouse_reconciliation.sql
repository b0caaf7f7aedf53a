WITH versions AS (
  SELECT date, id, is_stored, (created_at, ip_address, device_id, user_id, uuid, event_type,
    device_type, platform, event_properties, user_email, metadata) AS content
  FROM (
    SELECT *, false AS is_stored FROM {{landed_events}}
    UNION ALL BY NAME SELECT *, true AS is_stored FROM {{dated_stored_events}}
  )
), ids AS (
  SELECT date, id, count(*) FILTER (NOT is_stored) AS landed, count(*) FILTER (is_stored) AS stored,
    count(DISTINCT (content, is_stored)) = 2 * count(DISTINCT content) AS is_equal
  FROM versions
  GROUP BY date, id
)
SELECT date, sum(landed)::BIGINT AS landed_rows, sum(stored)::BIGINT AS stored_rows,
  count(*) FILTER (stored = 0) AS missing_ids, count(*) FILTER (landed = 0) AS extra_ids,
  count(*) FILTER (is_equal) AS equal_ids,
  count(*) FILTER (landed > 0 AND stored > 0 AND NOT is_equal) AS changed_ids
FROM ids
GROUP BY date
