SELECT * FROM tool_queries
