SELECT * FROM latest_supply_costs
