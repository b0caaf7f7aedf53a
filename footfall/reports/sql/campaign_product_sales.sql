WITH lines AS (
  SELECT user_id, created_at, line ->> 'sku' AS sku, line ->> 'qty' AS quantity
  FROM (SELECT *, unnest(payload -> '$.basket[*]') AS line FROM {{landed_events}})
  WHERE event_type = 'purchase'
)
SELECT utm_source, sku, sum(quantity::BIGINT)::BIGINT AS units, count(DISTINCT user_id) AS buyers
FROM lines JOIN {{first_touch_history}} USING (user_id)
WHERE created_at >= visited_at AND sku IS NOT NULL AND regexp_full_match(quantity, '-?[0-9]{1,12}')
GROUP BY ALL
