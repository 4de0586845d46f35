SELECT month, CAST(rank AS INTEGER) AS rank, full_table_name, queries, users
FROM (
    SELECT month, full_table_name, queries, users,
           row_number() OVER (PARTITION BY month ORDER BY queries DESC, full_table_name ASC) AS rank
    FROM (
        SELECT CAST(date_trunc('month', query_start_time) AS DATE) AS month, full_table_name,
               count(DISTINCT query_id) AS queries, count(DISTINCT user_name) AS users
        FROM base_table_access GROUP BY 1, 2
    )
)
WHERE rank <= 20
