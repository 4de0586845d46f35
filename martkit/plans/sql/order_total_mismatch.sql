SELECT id AS order_id, subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
       order_total - tax_paid - subtotal AS difference_cents
FROM raw_orders
WHERE order_total - tax_paid - subtotal <> 0
