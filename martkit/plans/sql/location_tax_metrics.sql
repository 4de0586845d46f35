SELECT CAST(year(opened_date) AS INTEGER) AS opened_year, count(*) AS locations,
       CAST(sum(tax_rate) AS DOUBLE) / count(tax_rate) AS avg_tax_rate
FROM dim_locations GROUP BY 1
