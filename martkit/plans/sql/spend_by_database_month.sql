SELECT CAST(date_trunc('month', date) AS DATE) AS month, database_name,
       CAST(sum(usage) AS DECIMAL(38,9)) AS usage,
       CAST(sum(usage_net_cloud_services) AS DECIMAL(38,9)) AS usage_net_cloud_services,
       sum(spend) AS spend, sum(spend_net_cloud_services) AS spend_net_cloud_services,
       count(*) FILTER (WHERE usage_rate IS NULL) AS unpriced_rows
FROM daily_spend GROUP BY 1, 2
