WITH RECURSIVE uses AS MATERIALIZED (SELECT DISTINCT user_id, device_id FROM {{landed_events}}),
neighbours AS MATERIALIZED (
  SELECT DISTINCT a.user_id, b.user_id AS other FROM uses AS a JOIN uses AS b USING (device_id)
), reach AS (
  SELECT DISTINCT user_id, user_id AS label FROM uses WHERE user_id IS NOT NULL
  UNION
  SELECT other, label FROM reach JOIN neighbours USING (user_id) WHERE label < other
), users AS (SELECT user_id, min(label) AS label FROM reach GROUP BY user_id),
nodes AS (
  SELECT 'user' AS node_type, user_id AS node_id, label AS group_user_id FROM users
  UNION ALL
  SELECT 'device', device_id, min(label) FROM uses LEFT JOIN users USING (user_id)
  WHERE device_id IS NOT NULL
  GROUP BY device_id
)
SELECT *, count(*) FILTER (node_type = 'user') OVER members AS group_users,
  if(group_user_id IS NULL, 1, count(*) FILTER (node_type = 'device') OVER members) AS group_devices
FROM nodes
WINDOW members AS (PARTITION BY group_user_id)
