SELECT o.location_id,
       (SELECT min(l.location_name) FROM stg_locations l WHERE l.location_id = o.location_id) AS location_name,
       CAST(sum(subtotal) AS DECIMAL(26,2)) AS total_sales,
       '$' || format('{:,.2f}', CAST(round(CAST(sum(subtotal) AS DECIMAL(38,6)) / 1000, 2) AS DECIMAL(38,2))) || ' K'
           AS total_sales_display
FROM stg_orders o GROUP BY o.location_id
