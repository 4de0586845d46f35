SELECT order_id, location_id, ordered_at, latest_before,
       (epoch_us(latest_before) - epoch_us(ordered_at)) / 86400000000.0 AS days_late, file_row
FROM (
    SELECT id AS order_id, store_id AS location_id, ordered_at, file_row,
           max(ordered_at) OVER (ORDER BY file_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM (SELECT *, file_row_number AS file_row FROM raw_orders_positioned)
)
WHERE ordered_at < latest_before
