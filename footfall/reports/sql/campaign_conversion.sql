WITH follow_ups AS (
  SELECT user_id AS actor, created_at, feed, event_type = 'purchase' AS is_purchase,
    list_reverse(payload ->> '$.*')[list_position(list_reverse(json_keys(payload)), 'amount_cents')]
      AS amount
  FROM {{landed_events}}
)
SELECT utm_source, utm_campaign, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (is_purchase) AS buyers,
  count(*) FILTER (is_purchase) AS purchases,
  sum(CASE WHEN is_purchase AND regexp_full_match(amount, '-?[0-9]{1,12}') THEN amount::BIGINT
    ELSE 0 END)::BIGINT
    AS revenue_cents,
  count(DISTINCT user_id) FILTER (feed = 'app') AS app_users
FROM {{first_touch_history}} LEFT JOIN follow_ups
  ON user_id = actor AND epoch_us(created_at) - epoch_us(visited_at) BETWEEN 0 AND 1209599999999
GROUP BY ALL
