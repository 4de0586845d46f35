WITH i AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS items,
           CASE WHEN sum(revenue_per_item) > 0
                THEN CAST(sum(profit_per_item) * 10000 AS DOUBLE) / CAST(sum(revenue_per_item) * 100 AS DOUBLE)
                ELSE 0.0 END AS ratio_margin,
           avg(profit_margin_percent) AS item_margin
    FROM fct_order_items GROUP BY 1
),
o AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
           avg(profit_margin_percent) AS order_margin
    FROM fct_orders GROUP BY 1
)
SELECT i.month, i.items, o.orders, i.ratio_margin, i.item_margin, o.order_margin
FROM i JOIN o ON i.month = o.month
