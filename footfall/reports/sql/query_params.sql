SELECT id, position, param, value, is_first FROM {{web_parameters}}
