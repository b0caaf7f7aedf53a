WITH events AS (
  SELECT *, list_reverse(payload -> '$.*') AS members, list_reverse(json_keys(payload)) AS names,
    members[list_position(names, 'variant_b')] AS flag,
    members[list_position(names, 'amount_cents')] ->> '$' AS amount
  FROM {{landed_events}}
), exposed AS (
  SELECT user_id AS person, created_at AS exposed_at, flag::VARCHAR = 'true' AS in_b
  FROM events
  WHERE feed = 'web' AND user_id IS NOT NULL AND json_type(flag) = 'BOOLEAN'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, in_b) = 1
), outcomes AS (
  SELECT in_b, least(count(id), 1) AS converted, count(id) AS purchases,
    sum(CASE WHEN regexp_full_match(amount, '-?[0-9]{1,12}') THEN amount::BIGINT ELSE 0 END)::BIGINT
      AS revenue_cents
  FROM exposed LEFT JOIN (FROM events WHERE event_type = 'purchase') ON person = user_id
    AND epoch_us(created_at) - epoch_us(exposed_at) BETWEEN 0 AND 1209599999999
  GROUP BY person, in_b
), arms AS (
  SELECT metric, count(*) FILTER (NOT in_b) AS users_a, count(*) FILTER (in_b) AS users_b,
    avg(value) FILTER (NOT in_b) AS mean_a, avg(value) FILTER (in_b) AS mean_b,
    var_samp(value) FILTER (NOT in_b) AS variance_a, var_samp(value) FILTER (in_b) AS variance_b
  FROM unnest(['converted', 'purchases', 'revenue_cents']) AS metrics(metric)
    LEFT JOIN (UNPIVOT outcomes ON converted, purchases, revenue_cents INTO NAME metric VALUE value)
    USING (metric)
  GROUP BY metric
)
SELECT metric, users_a, users_b, mean_a, mean_b, mean_b - mean_a AS difference,
  sqrt(variance_a / users_a + variance_b / users_b) AS std_error
FROM arms
