-- One row per web row and piece of its query string.
SELECT *, list_position(params, param) = position AS is_first,
  mentions_tag AND regexp_full_match(param, 'utm_[\pL\pN_]+') AS is_tag
FROM (
  SELECT id, created_at, params, mentions_tag, generate_subscripts(params, 1)::INT AS position,
    unnest(params) AS param, unnest(raw_values) AS raw_value, unnest(decoded_values) AS value
  FROM {{parsed_web}}
  WHERE search_is_string
)
