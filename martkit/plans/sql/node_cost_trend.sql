WITH priced AS (
    SELECT t.dbt_node_name, t.start_time,
           CAST(t.total_elapsed_time AS DOUBLE) / 3600000.0 * CAST(r.credits_per_hour AS DOUBLE) AS compute_credits
    FROM tool_queries_parsed t
    ASOF LEFT JOIN warehouse_snapshots_distinct s
        ON t.warehouse_id = s.warehouse_id AND t.start_time >= s.snapshot_at
    LEFT JOIN credit_rates r ON r.warehouse_size = s.warehouse_size AND r.warehouse_type = s.warehouse_type
),
weekly AS (
    SELECT dbt_node_name, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS queries,
           sum(compute_credits) AS compute_credits
    FROM priced GROUP BY 1, 2
)
SELECT w.dbt_node_name, w.week_start, w.queries, w.compute_credits,
       p.compute_credits AS previous_week_credits, w.compute_credits - p.compute_credits AS change
FROM weekly w
LEFT JOIN weekly p
  ON p.dbt_node_name IS NOT DISTINCT FROM w.dbt_node_name AND p.week_start = w.week_start - INTERVAL 7 DAY
