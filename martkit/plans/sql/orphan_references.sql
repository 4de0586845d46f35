SELECT 'stg_order_items.order_id -> stg_orders.order_id' AS relationship, c.order_id AS child_value, count(*) AS child_rows
FROM stg_order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'stg_order_items.product_id -> stg_products.product_id' AS relationship, c.product_id AS child_value, count(*) AS child_rows
FROM stg_order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
UNION ALL
SELECT 'stg_orders.customer_id -> stg_customers.customer_id' AS relationship, c.customer_id AS child_value, count(*) AS child_rows
FROM stg_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL
SELECT 'stg_orders.location_id -> stg_locations.location_id' AS relationship, c.location_id AS child_value, count(*) AS child_rows
FROM stg_orders c WHERE c.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_locations p WHERE p.location_id = c.location_id) GROUP BY c.location_id
UNION ALL
SELECT 'fct_order_items.customer_sk -> dim_customers.customer_sk' AS relationship, c.customer_sk AS child_value, count(*) AS child_rows
FROM fct_order_items c WHERE c.customer_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_sk = c.customer_sk) GROUP BY c.customer_sk
UNION ALL
SELECT 'fct_order_items.location_sk -> dim_locations.location_sk' AS relationship, c.location_sk AS child_value, count(*) AS child_rows
FROM fct_order_items c WHERE c.location_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_locations p WHERE p.location_sk = c.location_sk) GROUP BY c.location_sk
UNION ALL
SELECT 'fct_order_items.product_sk -> dim_products.product_sk' AS relationship, c.product_sk AS child_value, count(*) AS child_rows
FROM fct_order_items c WHERE c.product_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_sk = c.product_sk) GROUP BY c.product_sk
UNION ALL
SELECT 'fct_orders.customer_sk -> dim_customers.customer_sk' AS relationship, c.customer_sk AS child_value, count(*) AS child_rows
FROM fct_orders c WHERE c.customer_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_sk = c.customer_sk) GROUP BY c.customer_sk
UNION ALL
SELECT 'fct_orders.location_sk -> dim_locations.location_sk' AS relationship, c.location_sk AS child_value, count(*) AS child_rows
FROM fct_orders c WHERE c.location_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_locations p WHERE p.location_sk = c.location_sk) GROUP BY c.location_sk
