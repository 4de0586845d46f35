WITH priced AS (
    SELECT t.*, s.snapshot_at, s.warehouse_size AS size, r.credits_per_hour
    FROM tool_queries_parsed t
    ASOF LEFT JOIN warehouse_snapshots_distinct s
        ON t.warehouse_id = s.warehouse_id AND t.start_time >= s.snapshot_at
    LEFT JOIN credit_rates r ON r.warehouse_size = s.warehouse_size AND r.warehouse_type = s.warehouse_type
)
SELECT warehouse_name,
       CASE WHEN warehouse_id IS NULL THEN 'no warehouse'
            WHEN snapshot_at IS NULL THEN 'no snapshot'
            WHEN size IS NULL THEN 'no size'
            ELSE 'no rate' END AS reason,
       count(*) AS queries, sum(total_elapsed_time) AS total_elapsed_time,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM priced
WHERE credits_per_hour IS NULL
GROUP BY 1, 2
