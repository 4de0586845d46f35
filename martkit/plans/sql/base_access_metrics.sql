SELECT full_table_name, CAST(date_trunc('month', query_start_time) AS DATE) AS month,
       count(DISTINCT _unique_id) AS count_unique_id
FROM base_table_access GROUP BY 1, 2
