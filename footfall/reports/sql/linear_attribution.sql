SELECT utm_source, utm_campaign, sum(share) AS credit, count(DISTINCT touch_no) AS credited_touches
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY purchase_no) AS share FROM {{purchase_touches}})
WHERE touch_no IS NOT NULL
GROUP BY ALL
