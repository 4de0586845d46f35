SELECT CAST(start_time AS DATE) AS usage_date, service, count(*) AS usage_rows,
       CAST(coalesce(sum(usage), 0) AS DECIMAL(38,9)) AS total_usage
FROM (SELECT DISTINCT * FROM warehouse_usage) u
WHERE NOT EXISTS (SELECT 1 FROM usage_rates r WHERE r.rate_date = CAST(u.start_time AS DATE) AND r.service = u.service)
GROUP BY 1, 2
