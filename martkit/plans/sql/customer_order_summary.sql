SELECT f.customer_id,
       (SELECT min(c.customer_name) FROM stg_customers c WHERE c.customer_id = f.customer_id) AS customer_name,
       count(DISTINCT order_id) AS orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(order_total_revenue) AS DECIMAL(26,2)) AS order_total_revenue,
       CAST(sum(calculated_revenue) AS DECIMAL(36,2)) AS calculated_revenue,
       CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit
FROM fct_orders f
GROUP BY f.customer_id
