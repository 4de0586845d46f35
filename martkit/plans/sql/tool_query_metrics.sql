SELECT dbt_node_name, count(*) AS queries,
       CAST(sum(total_elapsed_time) AS BIGINT) AS total_elapsed_time_sum,
       CAST(sum(total_elapsed_time) AS DOUBLE) / count(total_elapsed_time) AS avg_elapsed_time,
       CAST(sum(bytes_scanned) AS BIGINT) AS total_bytes_scanned,
       CAST(sum(bytes_scanned) AS DOUBLE) / count(bytes_scanned) AS avg_bytes_scanned,
       CAST(sum(credits_used_cloud_services) AS DECIMAL(38,9)) AS total_credits_used_cloud_services,
       CAST(sum(credits_used_cloud_services) AS DOUBLE) / count(credits_used_cloud_services)
           AS avg_credits_used_cloud_services
FROM tool_queries GROUP BY 1
