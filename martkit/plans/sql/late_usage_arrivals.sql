SELECT service, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS late_rows,
       max((epoch_us(latest_before) - epoch_us(start_time)) / 86400000000.0) AS max_days_late
FROM (
    SELECT service, start_time,
           max(start_time) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_before
    FROM usage_positioned
)
WHERE start_time < latest_before
GROUP BY 1, 2
