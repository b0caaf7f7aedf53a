SELECT id, created_at, user_id, page_path, page_search, referrer, locale, metadata_user_id,
  COLUMNS('^utm_')
FROM {{parsed_web}}
