SELECT *, nullif(page ->> 'offset', '') AS next_offset, page -> '$.records[*]' AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM feed_pages)
WHERE json_type(page, '$.records') = 'ARRAY'
