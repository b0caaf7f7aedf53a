SELECT id, created_at, param AS tag, value FROM {{web_parameters}} WHERE is_tag AND is_first
