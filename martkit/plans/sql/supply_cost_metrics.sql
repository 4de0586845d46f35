SELECT count(*) AS products, CAST(sum(total_supply_cost) AS DECIMAL(36,2)) AS total_supply_cost_sum,
       CAST(sum(total_supply_cost) AS DOUBLE) / count(total_supply_cost) AS avg_supply_cost
FROM product_supply_costs
