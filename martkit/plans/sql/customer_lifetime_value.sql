SELECT customer_id, orders, order_days, first_order_day, last_order_day, calculated_revenue, total_profit,
       CAST(total_profit AS DOUBLE) / orders AS profit_per_order,
       CASE WHEN order_days > 1 THEN CAST(last_order_day - first_order_day AS DOUBLE) / (order_days - 1) END
           AS mean_days_between_orders
FROM (
    SELECT customer_id, count(DISTINCT order_id) AS orders, count(DISTINCT CAST(order_date AS DATE)) AS order_days,
           min(CAST(order_date AS DATE)) AS first_order_day, max(CAST(order_date AS DATE)) AS last_order_day,
           CAST(sum(calculated_revenue) AS DECIMAL(36,2)) AS calculated_revenue,
           CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit
    FROM fct_orders GROUP BY customer_id
)
