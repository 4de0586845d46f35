SELECT location_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(order_total_revenue) AS DECIMAL(26,2)) AS total_revenue,
       CAST(sum(order_total_revenue) AS DOUBLE) / count(order_total_revenue) AS avg_order_revenue,
       CAST(sum(order_subtotal) AS DECIMAL(26,2)) AS total_subtotal,
       CAST(sum(order_subtotal) AS DOUBLE) / count(order_subtotal) AS avg_subtotal,
       CAST(sum(order_tax) AS DECIMAL(26,2)) AS total_tax,
       CAST(sum(order_tax) AS DOUBLE) / count(order_tax) AS avg_tax,
       CAST(sum(item_count) AS BIGINT) AS total_items,
       CAST(sum(item_count) AS DOUBLE) / count(item_count) AS avg_items_per_order,
       count(*) AS total_orders,
       CAST(sum(calculated_revenue) AS DECIMAL(36,2)) AS total_calculated_revenue,
       CAST(sum(calculated_revenue) AS DOUBLE) / count(calculated_revenue) AS avg_calculated_revenue,
       CAST(sum(total_supply_cost) AS DECIMAL(38,2)) AS total_supply_cost_sum,
       CAST(sum(total_supply_cost) AS DOUBLE) / count(total_supply_cost) AS avg_supply_cost,
       CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit_sum,
       CAST(sum(total_profit) AS DOUBLE) / count(total_profit) AS avg_profit,
       avg(profit_margin_percent) AS avg_profit_margin,
       avg(avg_item_profit_margin_percent) AS avg_item_profit_margin
FROM fct_orders GROUP BY 1, 2
