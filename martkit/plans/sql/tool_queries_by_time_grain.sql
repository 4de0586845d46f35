SELECT grain, period_start, count(*) AS queries, sum(total_elapsed_time) AS total_elapsed_time,
       sum(bytes_scanned) AS bytes_scanned
FROM (
    SELECT 'MINUTE' AS grain, date_trunc('minute', start_time) AS period_start, total_elapsed_time, bytes_scanned FROM tool_queries
    UNION ALL SELECT 'HOUR', date_trunc('hour', start_time), total_elapsed_time, bytes_scanned FROM tool_queries
    UNION ALL SELECT 'DAY', date_trunc('day', start_time), total_elapsed_time, bytes_scanned FROM tool_queries
    UNION ALL SELECT 'WEEK', date_trunc('week', start_time), total_elapsed_time, bytes_scanned FROM tool_queries
    UNION ALL SELECT 'MONTH', date_trunc('month', start_time), total_elapsed_time, bytes_scanned FROM tool_queries
)
GROUP BY 1, 2
