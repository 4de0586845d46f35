SELECT product_type, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(unit_price) AS DECIMAL(26,2)) AS total_unit_price,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_unit_price,
       CAST(sum(unit_supply_cost) AS DECIMAL(36,2)) AS total_unit_supply_cost,
       CAST(sum(unit_supply_cost) AS DOUBLE) / count(unit_supply_cost) AS avg_unit_supply_cost,
       CAST(sum(revenue_per_item) AS DECIMAL(26,2)) AS total_revenue,
       CAST(sum(revenue_per_item) AS DOUBLE) / count(revenue_per_item) AS avg_revenue_per_item,
       CAST(sum(cost_per_item) AS DECIMAL(36,2)) AS total_cost,
       CAST(sum(cost_per_item) AS DOUBLE) / count(cost_per_item) AS avg_cost_per_item,
       CAST(sum(profit_per_item) AS DECIMAL(37,2)) AS total_profit,
       CAST(sum(profit_per_item) AS DOUBLE) / count(profit_per_item) AS avg_profit_per_item,
       avg(profit_margin_percent) AS avg_profit_margin
FROM fct_order_items GROUP BY 1, 2
