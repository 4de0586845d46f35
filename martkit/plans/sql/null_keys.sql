SELECT 'stg_customers' AS model, 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM stg_customers
UNION ALL
SELECT 'stg_locations' AS model, 'location_id' AS "column", count(*) FILTER (WHERE location_id IS NULL) AS null_rows FROM stg_locations
UNION ALL
SELECT 'stg_order_items' AS model, 'order_item_id' AS "column", count(*) FILTER (WHERE order_item_id IS NULL) AS null_rows FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM stg_order_items
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM stg_orders
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM stg_products
UNION ALL
SELECT 'stg_supplies' AS model, 'supply_uuid' AS "column", count(*) FILTER (WHERE supply_uuid IS NULL) AS null_rows FROM stg_supplies
UNION ALL
SELECT 'dim_customers' AS model, 'customer_sk' AS "column", count(*) FILTER (WHERE customer_sk IS NULL) AS null_rows FROM dim_customers
UNION ALL
SELECT 'dim_locations' AS model, 'location_sk' AS "column", count(*) FILTER (WHERE location_sk IS NULL) AS null_rows FROM dim_locations
UNION ALL
SELECT 'dim_products' AS model, 'product_sk' AS "column", count(*) FILTER (WHERE product_sk IS NULL) AS null_rows FROM dim_products
UNION ALL
SELECT 'fct_order_items' AS model, 'customer_sk' AS "column", count(*) FILTER (WHERE customer_sk IS NULL) AS null_rows FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'location_sk' AS "column", count(*) FILTER (WHERE location_sk IS NULL) AS null_rows FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'product_sk' AS "column", count(*) FILTER (WHERE product_sk IS NULL) AS null_rows FROM fct_order_items
UNION ALL
SELECT 'fct_orders' AS model, 'customer_sk' AS "column", count(*) FILTER (WHERE customer_sk IS NULL) AS null_rows FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'location_sk' AS "column", count(*) FILTER (WHERE location_sk IS NULL) AS null_rows FROM fct_orders
