SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(DISTINCT order_id) AS total_order_count,
       CAST(sum(subtotal) AS DECIMAL(26,2)) AS total_sales
FROM stg_orders GROUP BY 1
