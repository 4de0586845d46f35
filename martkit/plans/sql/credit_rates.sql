SELECT * FROM credit_rates
