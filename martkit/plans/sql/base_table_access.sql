SELECT * FROM base_table_access
