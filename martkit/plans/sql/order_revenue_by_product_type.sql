WITH pairs AS (
    SELECT i.product_type, i.order_item_id, i.revenue_per_item, o.order_id, o.order_total_revenue
    FROM fct_orders o JOIN fct_order_items i ON o.order_id = i.order_id
),
per_order AS (
    SELECT product_type, count(DISTINCT order_id) AS total_orders,
           CAST(sum(order_total_revenue) AS DECIMAL(26,2)) AS total_revenue
    FROM (SELECT DISTINCT product_type, order_id, order_total_revenue FROM pairs) GROUP BY product_type
),
per_item AS (
    SELECT product_type, CAST(sum(revenue_per_item) AS DECIMAL(26,2)) AS item_revenue
    FROM (SELECT DISTINCT product_type, order_item_id, revenue_per_item FROM pairs) GROUP BY product_type
)
SELECT p.product_type, p.total_orders, p.total_revenue, i.item_revenue
FROM per_order p JOIN per_item i ON p.product_type IS NOT DISTINCT FROM i.product_type
