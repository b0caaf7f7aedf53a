UNPIVOT (SELECT COLUMNS('^utm_') FROM {{parsed_web}}) ON COLUMNS(*) INTO NAME tag VALUE value
