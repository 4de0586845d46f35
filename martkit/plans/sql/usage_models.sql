-- Reference definitions of the monitoring models for DuckDB over the raw
-- usage logs; appended after the star-schema expressions.
daily_usage AS (
    SELECT CAST(start_time AS DATE) AS date, service, storage_type, warehouse_name, database_name,
           CAST(coalesce(sum(usage) FILTER (WHERE usage_type <> 'adjustment for included cloud services'), 0)
                AS DECIMAL(38,9)) AS usage,
           CAST(coalesce(sum(usage) FILTER (WHERE usage_type <> 'adjustment for included cloud services'), 0)
                + coalesce(sum(usage) FILTER (WHERE usage_type = 'adjustment for included cloud services'), 0)
                AS DECIMAL(38,9)) AS usage_net_cloud_services
    FROM (SELECT DISTINCT * FROM warehouse_usage)
    GROUP BY 1, 2, 3, 4, 5
),
rate_sheet AS (
    SELECT DISTINCT ON (rate_date, service) * FROM usage_rates
),
daily_spend AS (
    SELECT d.date, d.service, d.storage_type, d.warehouse_name, d.database_name, d.usage,
           d.usage_net_cloud_services,
           CAST(d.usage AS DOUBLE) * CAST(r.usage_rate AS DOUBLE) AS spend,
           CAST(d.usage_net_cloud_services AS DOUBLE) * CAST(r.usage_rate AS DOUBLE) AS spend_net_cloud_services,
           r.usage_rate, r.usage_unit, r.currency
    FROM daily_usage d LEFT JOIN rate_sheet r ON r.rate_date = d.date AND r.service = d.service
),
tool_queries_parsed AS (
    SELECT DISTINCT ON (query_id) query_id,
           json_extract_string(tag, '$.node_name') AS dbt_node_name,
           json_extract_string(tag, '$.node_resource_type') AS dbt_node_resource_type,
           json_extract_string(tag, '$.materialized') AS dbt_node_materialized,
           json_extract_string(tag, '$.project_name') AS dbt_project_name,
           json_extract_string(tag, '$.invocation_id') AS invocation_id,
           warehouse_id, warehouse_name, user_name, execution_status, start_time, end_time,
           total_elapsed_time, bytes_scanned, credits_used_cloud_services
    FROM (SELECT *, TRY_CAST(query_tag AS JSON) AS tag FROM query_log)
    WHERE json_type(tag) = 'OBJECT' AND json_extract_string(tag, '$.app') = 'dbt'
),
tool_queries AS (
    SELECT query_id, dbt_node_name, dbt_node_resource_type, dbt_node_materialized, dbt_project_name,
           warehouse_name, user_name, start_time, end_time, total_elapsed_time, bytes_scanned,
           credits_used_cloud_services
    FROM tool_queries_parsed
),
base_table_access AS (
    SELECT DISTINCT ON (query_id, full_table_name) query_start_time, user_name, full_table_name, query_id,
           md5(concat_ws('|', 'S' || length(query_id) || ':' || query_id,
                              'S' || length(full_table_name) || ':' || full_table_name)) AS _unique_id
    FROM (
        SELECT query_id, query_start_time, user_name, o.object_name AS full_table_name, o.object_domain AS domain
        FROM (SELECT *, unnest(base_objects_accessed) AS o FROM access_log)
    ) WHERE domain = 'Table'
),
direct_table_access AS (
    SELECT DISTINCT ON (query_id, full_table_name) query_start_time, user_name, full_table_name, query_id,
           md5(concat_ws('|', 'S' || length(query_id) || ':' || query_id,
                              'S' || length(full_table_name) || ':' || full_table_name)) AS _unique_id
    FROM (
        SELECT query_id, query_start_time, user_name, o.object_name AS full_table_name, o.object_domain AS domain
        FROM (SELECT *, unnest(direct_objects_accessed) AS o FROM access_log)
    ) WHERE domain = 'Table'
),
credit_rates AS (
    SELECT DISTINCT ON (warehouse_size, warehouse_type) warehouse_size, warehouse_type, credits_per_hour,
           CAST(credits_per_hour AS DOUBLE) / 60.0 AS credits_per_minute,
           CAST(credits_per_hour AS DOUBLE) / 3600.0 AS credits_per_second
    FROM warehouse_size_rates
),
warehouse_snapshots_distinct AS (
    SELECT DISTINCT ON (warehouse_id, snapshot_at) * FROM warehouse_snapshots
),
warehouse_type2_history AS (
    SELECT warehouse_id, warehouse_name, warehouse_size, snapshot_at AS valid_from,
           lead(snapshot_at) OVER (PARTITION BY warehouse_id ORDER BY snapshot_at) AS valid_to,
           lead(snapshot_at) OVER (PARTITION BY warehouse_id ORDER BY snapshot_at) IS NULL AS is_current
    FROM (
        SELECT *, lag(warehouse_name) OVER w AS prev_name, lag(warehouse_size) OVER w AS prev_size,
               row_number() OVER w AS n
        FROM warehouse_snapshots_distinct
        WINDOW w AS (PARTITION BY warehouse_id ORDER BY snapshot_at)
    )
    WHERE n = 1 OR warehouse_name IS DISTINCT FROM prev_name OR warehouse_size IS DISTINCT FROM prev_size
)
