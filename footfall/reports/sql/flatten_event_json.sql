SELECT feed, id, member, value_type,
  CASE WHEN value_type = 'string' THEN value END AS string_value,
  CASE WHEN value_type = 'number' THEN value::DOUBLE END AS number_value,
  CASE WHEN value_type = 'boolean' THEN value = 'true' END AS boolean_value,
  CASE WHEN value_type IN ('object', 'array') THEN value END AS json_value
FROM {{payload_members}}
