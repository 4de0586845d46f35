SELECT o.id AS order_id, o.store_id AS location_id,
       CAST(CAST(o.ordered_at AS DATE) AS TIMESTAMP) AS ordered_at,
       CAST(CAST(o.order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS order_total,
       (SELECT count(*) FROM raw_items i WHERE i.order_id = o.id) AS raw_item_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ordered_at DESC, order_total DESC, store_id DESC) AS rn
    FROM raw_orders
) o
WHERE o.rn = 1 AND NOT EXISTS (SELECT 1 FROM fct_order_items f WHERE f.order_id = o.id)
