SELECT t.dbt_node_name, CAST(date_trunc('week', t.start_time) AS DATE) AS week_start, count(*) AS failed_queries,
       sum(t.total_elapsed_time) AS total_elapsed_time,
       sum(CAST(t.total_elapsed_time AS DOUBLE) / 3600000.0 * CAST(r.credits_per_hour AS DOUBLE)) AS compute_credits,
       count(*) FILTER (WHERE r.credits_per_hour IS NULL) AS unpriced_queries
FROM tool_queries_parsed t
ASOF LEFT JOIN warehouse_snapshots_distinct s
    ON t.warehouse_id = s.warehouse_id AND t.start_time >= s.snapshot_at
LEFT JOIN credit_rates r ON r.warehouse_size = s.warehouse_size AND r.warehouse_type = s.warehouse_type
WHERE t.execution_status = 'FAIL'
GROUP BY 1, 2
