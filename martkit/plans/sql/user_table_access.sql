SELECT user_name, full_table_name, count(DISTINCT query_id) AS queries,
       min(query_start_time) AS first_access, max(query_start_time) AS last_access
FROM direct_table_access GROUP BY 1, 2
