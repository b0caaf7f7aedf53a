SELECT id, page_path, page_search, referrer, locale, metadata_user_id FROM {{parsed_web}}
