WITH records AS MATERIALIZED (
  SELECT *,
    coalesce(reason, 'bad_json') = 'bad_json' AND coalesce(json_valid(event_properties), true)
      AS accepted
  FROM {{walked_records}} JOIN {{page_records}} USING (page_id, record_no, feed, fetch_day)
), batches AS (
  SELECT feed, fetch_day,
    CASE WHEN NOT passed OR feed = 'App events' AND NOT has_type THEN 'check'
      WHEN feed = 'App events' AND NOT is_clean THEN 'rejects' END AS stopped_by
  FROM {{check_fetched_batches}} LEFT JOIN (
    SELECT feed, fetch_day, bool_and(accepted) AS is_clean,
      bool_or(list_contains(lowered, 'event_type')) AS has_type
    FROM records GROUP BY ALL
  ) USING (feed, fetch_day)
)
SELECT batches.*, id, created_at, user_id, event_type, event_properties, metadata,
  texts[list_position(lowered, 'notes')] AS notes,
  texts[list_position(lowered, 'synced')] AS synced,
  texts[list_position(lowered, 'coupon')] AS coupon
FROM batches LEFT JOIN (
  FROM records SEMI JOIN (FROM batches WHERE stopped_by IS NULL) USING (feed, fetch_day)
  WHERE accepted
) USING (feed, fetch_day)
