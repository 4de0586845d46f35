SELECT warehouse_id, valid_from AS changed_at, warehouse_name, prev_size AS old_size, warehouse_size AS new_size
FROM (
    SELECT *, lag(warehouse_size) OVER w AS prev_size, row_number() OVER w AS n
    FROM warehouse_type2_history WINDOW w AS (PARTITION BY warehouse_id ORDER BY valid_from)
)
WHERE n > 1 AND warehouse_size IS DISTINCT FROM prev_size
