SELECT product_type,
       CAST(sum(product_price) AS DECIMAL(26,2)) AS total_product_price,
       CAST(sum(product_price) AS DOUBLE) / count(product_price) AS avg_product_price,
       CAST(sum(supply_cost) AS DECIMAL(36,2)) AS total_supply_cost,
       CAST(sum(supply_cost) AS DOUBLE) / count(supply_cost) AS avg_supply_cost,
       CAST(sum(profit_per_unit) AS DECIMAL(37,2)) AS total_profit_per_unit,
       CAST(sum(profit_per_unit) AS DOUBLE) / count(profit_per_unit) AS avg_profit_per_unit,
       avg(profit_margin_percent) AS avg_profit_margin
FROM dim_products GROUP BY 1
