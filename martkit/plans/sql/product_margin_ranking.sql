SELECT CAST(dense_rank() OVER (ORDER BY profit_margin_percent DESC) AS INTEGER) AS margin_rank,
       product_id, product_name, product_type, product_price, supply_cost, profit_per_unit,
       profit_margin_percent
FROM dim_products
