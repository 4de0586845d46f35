SELECT supply_id, product_id, effective_at, count(DISTINCT supply_cost) AS costs,
       min(supply_cost) AS min_cost, max(supply_cost) AS max_cost, count(*) AS rows
FROM stg_supplies
GROUP BY supply_id, product_id, effective_at
HAVING count(DISTINCT supply_cost) >= 2
