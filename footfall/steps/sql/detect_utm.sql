SELECT id, if(search_is_string, page_search, NULL) AS page_search,
  coalesce(search_is_string AND mentions_tag, false) AS mentions_tag
FROM {{parsed_web}}
