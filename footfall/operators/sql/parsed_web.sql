-- Web rows with the usual metadata members, their query-string parameters and the six tags.
WITH members AS (
  SELECT *,
    list_reverse(json_keys(payload)) AS names,
    list_reverse(payload ->> '$.*') AS texts,
    list_reverse(json_type(payload, '$.*')) AS types
  FROM {{landed_events}}
  WHERE feed = 'web'
), lifted AS (
  SELECT *,
    texts[list_position(names, 'page_path')] AS page_path,
    texts[list_position(names, 'page_search')] AS page_search,
    texts[list_position(names, 'referrer')] AS referrer,
    texts[list_position(names, 'locale')] AS locale,
    texts[list_position(names, 'user_id')] AS metadata_user_id,
    types[list_position(names, 'page_path')] = 'VARCHAR' AS path_is_string,
    types[list_position(names, 'page_search')] = 'VARCHAR' AS search_is_string,
    regexp_matches(page_search, '(^|[^\pL\pN_])utm_[\pL\pN_]+=') AS mentions_tag,
    nullif(regexp_replace(page_search, '^\?', ''), '') AS query,
    string_split(regexp_replace(query, '&([\pL\pN_]+=)', chr(65535) || '\1', 'g'), chr(65535))
      AS pieces
  FROM members
), split AS (
  SELECT *,
    [split_part(piece, '=', 1) FOR piece IN pieces] AS params,
    [regexp_extract(piece, '(?s)=(.*)', 1) FOR piece IN pieces] AS raw_values
  FROM lifted
), decoded AS (
  -- Each token is one UTF-8 sequence, the longest start of one, a single escape or plain text.
  SELECT *, [
    coalesce(array_to_string([
      coalesce(try(url_decode(token)), chr(65533))
      FOR token IN regexp_extract_all(raw, replace(
        '(?is)%(?:C[2-9A-F]|D[0-9A-F]|E0%[AB][0-9A-F]|ED%[89][0-9A-F]|E[1-9A-CEF]~)~?'
        || '|%(?:F0%[9AB][0-9A-F]|F4%8[0-9A-F]|F[1-3]~)~?~?|%[0-9A-F]{2}|[^%]+|%',
        '~', '(?:%[89AB][0-9A-F])'))
    ], ''), '') FOR raw IN raw_values
  ] AS decoded_values
  FROM split
)
SELECT *,
  if(mentions_tag AND search_is_string, decoded_values, NULL) AS tag_values,
  tag_values[list_position(params, 'utm_campaign')] AS utm_campaign,
  tag_values[list_position(params, 'utm_content')] AS utm_content,
  tag_values[list_position(params, 'utm_device')] AS utm_device,
  tag_values[list_position(params, 'utm_medium')] AS utm_medium,
  tag_values[list_position(params, 'utm_source')] AS utm_source,
  tag_values[list_position(params, 'utm_term')] AS utm_term
FROM decoded
