SELECT t.dbt_node_name, CAST(t.start_time AS DATE) AS day, count(*) AS queries,
       sum(t.total_elapsed_time) AS total_elapsed_time,
       sum(CAST(t.total_elapsed_time AS DOUBLE) / 3600000.0 * CAST(r.credits_per_hour AS DOUBLE)) AS compute_credits,
       count(*) FILTER (WHERE r.credits_per_hour IS NULL) AS unpriced_queries,
       CAST(sum(t.credits_used_cloud_services) AS DECIMAL(38,9)) AS cloud_services_credits
FROM tool_queries_parsed t
ASOF LEFT JOIN warehouse_snapshots_distinct s
    ON t.warehouse_id = s.warehouse_id AND t.start_time >= s.snapshot_at
LEFT JOIN credit_rates r ON r.warehouse_size = s.warehouse_size AND r.warehouse_type = s.warehouse_type
GROUP BY 1, 2
