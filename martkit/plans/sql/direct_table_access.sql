SELECT * FROM direct_table_access
