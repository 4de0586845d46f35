SELECT order_id, order_subtotal, calculated_revenue,
       CAST(calculated_revenue - order_subtotal AS DECIMAL(27,2)) AS difference, item_count
FROM fct_orders
WHERE abs(calculated_revenue - order_subtotal) > 0.00
