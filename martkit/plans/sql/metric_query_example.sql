WITH order_rows AS (
    SELECT DISTINCT p.product_type, CAST(date_trunc('month', i.order_date) AS DATE) AS month,
           o.order_id, o.customer_id, o.location_id, o.order_date,
           o.order_total_revenue, o.order_subtotal, o.order_tax
    FROM fct_orders o
    LEFT JOIN fct_order_items i ON o.order_id = i.order_id
    LEFT JOIN dim_products p ON i.product_sk = p.product_sk
),
order_metrics AS (
    SELECT product_type, month, CAST(sum(order_total_revenue) AS DECIMAL(26,2)) AS total_revenue,
           count(*) AS total_orders
    FROM order_rows GROUP BY 1, 2
),
item_metrics AS (
    SELECT p.product_type, CAST(date_trunc('month', i.order_date) AS DATE) AS month,
           CAST(sum(i.cost_per_item) AS DECIMAL(36,2)) AS total_cost,
           CAST(sum(i.profit_per_item) AS DECIMAL(37,2)) AS total_profit
    FROM fct_order_items i LEFT JOIN dim_products p ON i.product_sk = p.product_sk
    GROUP BY 1, 2
)
SELECT coalesce(o.product_type, i.product_type) AS product_type, coalesce(o.month, i.month) AS month,
       o.total_revenue, o.total_orders, i.total_cost, i.total_profit
FROM order_metrics o FULL JOIN item_metrics i
  ON o.product_type IS NOT DISTINCT FROM i.product_type AND o.month IS NOT DISTINCT FROM i.month
