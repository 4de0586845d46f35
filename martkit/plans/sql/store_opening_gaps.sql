SELECT o.location_id, l.location_name, l.opened_date, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
       count(DISTINCT o.order_id) AS early_orders, count(*) AS early_rows, min(o.ordered_at) AS first_order_date
FROM stg_orders o JOIN stg_locations l ON o.location_id = l.location_id
WHERE o.ordered_at < l.opened_date
GROUP BY 1, 2, 3, 4
