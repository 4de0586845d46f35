SELECT * FROM warehouse_type2_history
