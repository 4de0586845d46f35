SELECT 'raw_customers' AS source, count(*) AS rows FROM raw_customers
UNION ALL
SELECT 'raw_stores' AS source, count(*) AS rows FROM raw_stores
UNION ALL
SELECT 'raw_products' AS source, count(*) AS rows FROM raw_products
UNION ALL
SELECT 'raw_supplies' AS source, count(*) AS rows FROM raw_supplies
UNION ALL
SELECT 'raw_orders' AS source, count(*) AS rows FROM raw_orders
UNION ALL
SELECT 'raw_items' AS source, count(*) AS rows FROM raw_items
