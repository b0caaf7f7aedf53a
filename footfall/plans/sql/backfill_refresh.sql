WITH refreshed AS MATERIALIZED (
  SELECT date FROM {{landed_events}}
  WHERE date BETWEEN DATE '2021-05-08' AND DATE '2021-05-21'
  GROUP BY date HAVING count(DISTINCT feed) = 2
), event AS MATERIALIZED (
  SELECT * FROM {{dated_stored_events}} WHERE date NOT IN (FROM refreshed)
  UNION ALL BY NAME SELECT * FROM {{loadable_events}} WHERE date IN (FROM refreshed)
), event_metrics AS (
  SELECT * FROM {{counts_by_day}} WHERE date IN (FROM refreshed)
  UNION ALL SELECT * FROM stored_metrics WHERE metric_date NOT IN (FROM refreshed)
), kept AS (
  FROM stored_attribution WHERE visited_at < TIMESTAMPTZ '2021-05-08 00:00:00+00'
), attribution AS (
  FROM kept
  UNION ALL
  SELECT user_id, visited_at, COLUMNS('^utm_') FROM {{tagged_web}} ANTI JOIN kept USING (user_id)
  WHERE date >= DATE '2021-05-08' AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id, tags) = 1
)
FROM {{warehouse_snapshot}}
