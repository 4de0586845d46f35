"""Column-level building blocks: money, keys, time grains, flags and formats.

Each function takes and returns :class:`pyspark.sql.Column` objects, so it
stays inside Spark's generated code; none is a Python UDF.
"""

from martkit.functions.money import cents_to_dollars, exact_mean, margin_percent
from martkit.functions.keys import surrogate_key
from martkit.functions.time import days_between, month_start, time_grain, truncate_to_day, week_start
from martkit.functions.predicates import category_flag
from martkit.functions.formatting import dollars_in_thousands

__all__ = [
    "cents_to_dollars",
    "exact_mean",
    "margin_percent",
    "surrogate_key",
    "days_between",
    "month_start",
    "time_grain",
    "truncate_to_day",
    "week_start",
    "category_flag",
    "dollars_in_thousands",
]
