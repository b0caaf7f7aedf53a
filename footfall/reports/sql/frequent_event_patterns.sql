WITH RECURSIVE day_sequences AS MATERIALIZED (
  SELECT list(event_type ORDER BY created_at, id, event_type) AS types
  FROM {{landed_events}}
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL
  GROUP BY user_id, date
), matches AS (
  SELECT []::VARCHAR[] AS matched, types AS rest FROM day_sequences
  UNION ALL
  SELECT list_append(matched, item), rest[list_position(rest, item) + 1:]
  FROM (SELECT *, unnest(list_distinct(rest)) AS item FROM matches WHERE len(matched) < 4)
)
SELECT array_to_string(matched, '>') AS pattern, len(matched)::INT AS length, sequences,
  sequences / total AS support
FROM (SELECT matched, count(*) AS sequences FROM matches WHERE len(matched) >= 2 GROUP BY matched),
  (SELECT count(*) AS total FROM day_sequences)
WHERE 50 * sequences >= total
