SELECT id, param, value FROM {{web_parameters}} WHERE is_first
