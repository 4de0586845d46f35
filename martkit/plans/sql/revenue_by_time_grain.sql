SELECT grain, period_start, count(DISTINCT order_id) AS orders,
       CAST(sum(order_total_revenue) AS DECIMAL(26,2)) AS total_revenue,
       CAST(sum(calculated_revenue) AS DECIMAL(36,2)) AS calculated_revenue
FROM (
    SELECT 'DAY' AS grain, CAST(order_date AS DATE) AS period_start, order_id, order_total_revenue, calculated_revenue FROM fct_orders
    UNION ALL SELECT 'WEEK', CAST(date_trunc('week', order_date) AS DATE), order_id, order_total_revenue, calculated_revenue FROM fct_orders
    UNION ALL SELECT 'MONTH', CAST(date_trunc('month', order_date) AS DATE), order_id, order_total_revenue, calculated_revenue FROM fct_orders
    UNION ALL SELECT 'QUARTER', CAST(date_trunc('quarter', order_date) AS DATE), order_id, order_total_revenue, calculated_revenue FROM fct_orders
    UNION ALL SELECT 'YEAR', CAST(date_trunc('year', order_date) AS DATE), order_id, order_total_revenue, calculated_revenue FROM fct_orders
)
GROUP BY 1, 2
