SELECT warehouse_type, count(*) AS sizes,
       CAST(sum(credits_per_hour) AS DOUBLE) / count(credits_per_hour) AS avg_credits_per_hour,
       avg(credits_per_minute) AS avg_credits_per_minute, avg(credits_per_second) AS avg_credits_per_second
FROM credit_rates GROUP BY 1
