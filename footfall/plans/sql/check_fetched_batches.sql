WITH scanned AS MATERIALIZED {{paged_scan}},
contents AS (
  SELECT feed, fetch_day, count(*) AS records, list_distinct(flatten(list(lowered))) AS sent
  FROM {{page_records}}
  WHERE page_id IN (SELECT page_id FROM scanned)
  GROUP BY ALL
), broken AS (
  SELECT feed, fetch_day, count(DISTINCT source_id) AS walks
  FROM feed_pages ANTI JOIN (FROM scanned WHERE complete) USING (source_id, feed, fetch_day)
  GROUP BY ALL
), expected AS (
  FROM (SELECT feed, list(column_name ORDER BY column_name) AS required
    FROM {{required_fields}} GROUP BY feed),
    (SELECT DISTINCT fetch_day FROM feed_pages)
)
SELECT feed, fetch_day, coalesce(records, 0) AS record_count,
  coalesce(array_to_string([name FOR name IN required IF NOT list_contains(coalesce(sent, []),
    name)], ','), '')
    AS missing_columns,
  coalesce(walks, 0) AS broken_walks,
  coalesce(list_has_all(sent, required), false) AND broken_walks = 0 AS passed
FROM expected LEFT JOIN contents USING (feed, fetch_day) LEFT JOIN broken USING (feed, fetch_day)
