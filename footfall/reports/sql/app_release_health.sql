WITH parsed AS (
  SELECT *, list_reverse(json_keys(payload)) AS names, list_reverse(payload -> '$.*') AS members,
    members[list_position(names, 'app_version')] AS version,
    members[list_position(names, 'load_ms')] AS load,
    members[list_position(names, 'error')] AS failure,
    CASE WHEN json_type(version) = 'VARCHAR' THEN version ->> '$' END AS app_version,
    CASE WHEN json_type(load) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN load::DOUBLE END AS load_ms
  FROM {{landed_events}}
  WHERE feed = 'app'
)
SELECT platform, app_version, count(*) AS events, count(DISTINCT device_id) AS devices,
  count(*) FILTER (event_type = 'error') AS errors,
  count(*) FILTER (event_type = 'error' AND (failure -> 'fatal')::VARCHAR = 'true') AS fatal_errors,
  errors / count(*) AS error_rate,
  list(load_ms ORDER BY load_ms)[(95 * count(load_ms) + 99) // 100] AS p95_load_ms
FROM parsed
GROUP BY platform, app_version
