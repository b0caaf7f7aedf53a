SELECT id, COLUMNS('^utm_') FROM {{parsed_web}}
