SELECT supply_id, product_id, supply_cost, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY supply_id, product_id ORDER BY effective_at) AS valid_to,
       lead(effective_at) OVER (PARTITION BY supply_id, product_id ORDER BY effective_at) IS NULL AS is_current
FROM (
    SELECT *, lag(supply_cost) OVER w AS prev_cost, row_number() OVER w AS n
    FROM (
        SELECT supply_id, product_id, effective_at, max(supply_cost) AS supply_cost
        FROM stg_supplies GROUP BY supply_id, product_id, effective_at
    )
    WINDOW w AS (PARTITION BY supply_id, product_id ORDER BY effective_at)
)
WHERE n = 1 OR supply_cost IS DISTINCT FROM prev_cost
