SELECT location_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       CAST(sum(order_total_revenue) AS DECIMAL(26,2)) AS order_total_revenue,
       CAST(sum(calculated_revenue) AS DECIMAL(36,2)) AS calculated_revenue,
       CAST(sum(total_supply_cost) AS DECIMAL(38,2)) AS total_supply_cost,
       CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit,
       CASE WHEN sum(calculated_revenue) > 0
            THEN CAST(sum(total_profit) * 10000 AS DOUBLE) / CAST(sum(calculated_revenue) * 100 AS DOUBLE)
            ELSE 0.0 END AS profit_margin_percent
FROM fct_orders
GROUP BY 1, 2
