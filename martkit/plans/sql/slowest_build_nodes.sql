SELECT CAST(row_number() OVER (ORDER BY avg_elapsed_time DESC, dbt_node_name ASC) AS INTEGER) AS rank,
       dbt_node_name, queries, avg_elapsed_time, max_elapsed_time
FROM (
    SELECT dbt_node_name, count(*) AS queries, avg(total_elapsed_time) AS avg_elapsed_time,
           max(total_elapsed_time) AS max_elapsed_time
    FROM tool_queries WHERE dbt_node_name IS NOT NULL GROUP BY 1
)
QUALIFY rank <= 10
