SELECT 'stg_customers' AS model, 'customer_id' AS key_column, customer_id AS key_value, count(*) AS occurrences
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_locations' AS model, 'location_id' AS key_column, location_id AS key_value, count(*) AS occurrences
FROM stg_locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_order_items' AS model, 'order_item_id' AS key_column, order_item_id AS key_value, count(*) AS occurrences
FROM stg_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS key_column, order_id AS key_value, count(*) AS occurrences
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS key_column, product_id AS key_value, count(*) AS occurrences
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_supplies' AS model, 'supply_id|product_id' AS key_column, supply_id || '|' || product_id AS key_value, count(*) AS occurrences
FROM stg_supplies WHERE supply_id || '|' || product_id IS NOT NULL GROUP BY supply_id || '|' || product_id HAVING count(*) >= 2
