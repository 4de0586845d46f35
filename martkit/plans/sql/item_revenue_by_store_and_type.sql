SELECT l.location_name, p.product_type, count(*) AS items,
       CAST(sum(f.revenue_per_item) AS DECIMAL(26,2)) AS total_revenue,
       CAST(sum(f.cost_per_item) AS DECIMAL(36,2)) AS total_cost,
       CAST(sum(f.profit_per_item) AS DECIMAL(37,2)) AS total_profit,
       avg(f.profit_margin_percent) AS avg_profit_margin
FROM fct_order_items f
LEFT JOIN dim_locations l ON f.location_sk = l.location_sk
LEFT JOIN dim_products p ON f.product_sk = p.product_sk
GROUP BY 1, 2
