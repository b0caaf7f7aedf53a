WITH RECURSIVE moves AS MATERIALIZED (SELECT DISTINCT * FROM {{page_views}}),
reached(page_path, depth, via_path) USING KEY (page_path) AS (
  SELECT DISTINCT page_path, 0, NULL::VARCHAR FROM moves WHERE page_path = '/'
  UNION ALL
  SELECT moves.page_path, min(depth) + 1, min(moved_from)
  FROM reached JOIN moves ON moved_from = reached.page_path
  WHERE moves.page_path NOT IN (SELECT page_path FROM recurring.reached)
  GROUP BY moves.page_path
)
FROM (SELECT DISTINCT page_path FROM moves) LEFT JOIN reached USING (page_path)
