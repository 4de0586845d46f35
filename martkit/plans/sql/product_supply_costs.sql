SELECT * FROM product_supply_costs
