SELECT 'dim_customers' AS model, 'customer_sk' AS "column", 'unique' AS "check", true AS active, (SELECT count(*) FROM (SELECT customer_sk FROM dim_customers WHERE customer_sk IS NOT NULL GROUP BY customer_sk HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'customer_sk' AS "column", 'not_null' AS "check", true AS active, (SELECT count(*) FROM dim_customers WHERE customer_sk IS NULL) AS failures
UNION ALL
SELECT 'dim_locations' AS model, 'location_sk' AS "column", 'unique' AS "check", true AS active, (SELECT count(*) FROM (SELECT location_sk FROM dim_locations WHERE location_sk IS NOT NULL GROUP BY location_sk HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'dim_locations' AS model, 'location_sk' AS "column", 'not_null' AS "check", true AS active, (SELECT count(*) FROM dim_locations WHERE location_sk IS NULL) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'product_sk' AS "column", 'unique' AS "check", true AS active, (SELECT count(*) FROM (SELECT product_sk FROM dim_products WHERE product_sk IS NOT NULL GROUP BY product_sk HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'product_sk' AS "column", 'not_null' AS "check", true AS active, (SELECT count(*) FROM dim_products WHERE product_sk IS NULL) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'customer_sk' AS "column", 'relationships' AS "check", true AS active, (SELECT count(*) FROM fct_order_items c WHERE c.customer_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_sk = c.customer_sk)) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'location_sk' AS "column", 'relationships' AS "check", true AS active, (SELECT count(*) FROM fct_order_items c WHERE c.location_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_locations p WHERE p.location_sk = c.location_sk)) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'product_sk' AS "column", 'relationships' AS "check", true AS active, (SELECT count(*) FROM fct_order_items c WHERE c.product_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_sk = c.product_sk)) AS failures
UNION ALL
SELECT 'fct_orders' AS model, 'customer_sk' AS "column", 'relationships' AS "check", true AS active, (SELECT count(*) FROM fct_orders c WHERE c.customer_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_sk = c.customer_sk)) AS failures
UNION ALL
SELECT 'fct_orders' AS model, 'location_sk' AS "column", 'relationships' AS "check", true AS active, (SELECT count(*) FROM fct_orders c WHERE c.location_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_locations p WHERE p.location_sk = c.location_sk)) AS failures
UNION ALL
SELECT 'stg_customers' AS model, 'customer_id' AS "column", 'unique' AS "check", false AS active, (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'stg_customers' AS model, 'customer_id' AS "column", 'not_null' AS "check", false AS active, (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'stg_locations' AS model, 'location_id' AS "column", 'unique' AS "check", false AS active, (SELECT count(*) FROM (SELECT location_id FROM stg_locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'stg_locations' AS model, 'location_id' AS "column", 'not_null' AS "check", false AS active, (SELECT count(*) FROM stg_locations WHERE location_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'order_item_id' AS "column", 'unique' AS "check", false AS active, (SELECT count(*) FROM (SELECT order_item_id FROM stg_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'order_item_id' AS "column", 'not_null' AS "check", false AS active, (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS "column", 'unique' AS "check", false AS active, (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS "column", 'not_null' AS "check", false AS active, (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS "column", 'unique' AS "check", false AS active, (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS "column", 'not_null' AS "check", false AS active, (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'stg_supplies' AS model, 'supply_uuid' AS "column", 'unique' AS "check", false AS active, (SELECT count(*) FROM (SELECT supply_uuid FROM stg_supplies WHERE supply_uuid IS NOT NULL GROUP BY supply_uuid HAVING count(*) >= 2)) AS failures
UNION ALL
SELECT 'stg_supplies' AS model, 'supply_uuid' AS "column", 'not_null' AS "check", false AS active, (SELECT count(*) FROM stg_supplies WHERE supply_uuid IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'order_id' AS "column", 'not_null' AS "check", false AS active, (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'order_id' AS "column", 'relationships' AS "check", false AS active, (SELECT count(*) FROM stg_order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = c.order_id)) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'order_total' AS "column", 'expression' AS "check", false AS active, (SELECT count(*) FROM stg_orders WHERE NOT (order_total - tax_paid = subtotal)) AS failures
