SELECT 'stg_customers' AS model, 'bronze' AS layer, 'view' AS materialization, count(*) AS rows FROM stg_customers
UNION ALL
SELECT 'stg_locations' AS model, 'bronze' AS layer, 'view' AS materialization, count(*) AS rows FROM stg_locations
UNION ALL
SELECT 'stg_order_items' AS model, 'bronze' AS layer, 'view' AS materialization, count(*) AS rows FROM stg_order_items
UNION ALL
SELECT 'stg_orders' AS model, 'bronze' AS layer, 'view' AS materialization, count(*) AS rows FROM stg_orders
UNION ALL
SELECT 'stg_products' AS model, 'bronze' AS layer, 'view' AS materialization, count(*) AS rows FROM stg_products
UNION ALL
SELECT 'stg_supplies' AS model, 'bronze' AS layer, 'view' AS materialization, count(*) AS rows FROM stg_supplies
UNION ALL
SELECT 'product_supply_costs' AS model, 'silver' AS layer, 'view' AS materialization, count(*) AS rows FROM product_supply_costs
UNION ALL
SELECT 'dim_customers' AS model, 'silver' AS layer, 'table' AS materialization, count(*) AS rows FROM dim_customers
UNION ALL
SELECT 'dim_locations' AS model, 'silver' AS layer, 'table' AS materialization, count(*) AS rows FROM dim_locations
UNION ALL
SELECT 'dim_products' AS model, 'silver' AS layer, 'table' AS materialization, count(*) AS rows FROM dim_products
UNION ALL
SELECT 'fct_order_items' AS model, 'silver' AS layer, 'table' AS materialization, count(*) AS rows FROM fct_order_items
UNION ALL
SELECT 'fct_orders' AS model, 'silver' AS layer, 'table' AS materialization, count(*) AS rows FROM fct_orders
UNION ALL
SELECT 'daily_spend' AS model, 'gold' AS layer, 'view' AS materialization, count(*) AS rows FROM daily_spend
UNION ALL
SELECT 'tool_queries' AS model, 'gold' AS layer, 'view' AS materialization, count(*) AS rows FROM tool_queries
UNION ALL
SELECT 'base_table_access' AS model, 'gold' AS layer, 'view' AS materialization, count(*) AS rows FROM base_table_access
UNION ALL
SELECT 'direct_table_access' AS model, 'gold' AS layer, 'view' AS materialization, count(*) AS rows FROM direct_table_access
UNION ALL
SELECT 'credit_rates' AS model, 'gold' AS layer, 'view' AS materialization, count(*) AS rows FROM credit_rates
UNION ALL
SELECT 'warehouse_type2_history' AS model, 'gold' AS layer, 'view' AS materialization, count(*) AS rows FROM warehouse_type2_history
