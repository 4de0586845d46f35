"""martkit: dimensional analytics on Spark DataFrames.

Turns raw shop sources (customers, stores, products, supplies, orders and
order items) into a star schema with exact revenue, cost and margin figures,
evaluates declared metrics by any dimension without double counting, checks
keys and relationships, and derives spend, query and table-access reports
from warehouse usage logs.  Every operator is a plain function over
DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
