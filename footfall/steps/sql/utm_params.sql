SELECT id, param, value, is_first FROM {{web_parameters}} WHERE is_tag
