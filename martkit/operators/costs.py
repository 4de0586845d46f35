"""Supply cost rollups: current cost per supply and product, totals per
product, same-moment conflicts and cost history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import latest_per_key, type2_periods

SUPPLY_KEY = ("supply_id", "product_id")

def current_cost_order() -> tuple:
    """Most recent version first; then highest cost (NULL lowest), smallest
    name, and not perishable before perishable, so the choice never depends
    on input order."""
    return (
        F.col("effective_at").desc_nulls_last(),
        F.col("supply_cost").desc_nulls_last(),
        F.col("supply_name").asc_nulls_last(),
        F.col("is_perishable_supply").asc_nulls_last(),
    )


def latest_supply_costs(supplies: DataFrame, order_by=None) -> DataFrame:
    """One current row per (supply_id, product_id) of staged supplies."""
    order_by = current_cost_order() if order_by is None else order_by
    return latest_per_key(supplies, SUPPLY_KEY, order_by).select(
        "supply_id", "product_id", "supply_name", "supply_cost", "is_perishable_supply", "effective_at"
    )


def product_supply_costs(latest: DataFrame) -> DataFrame:
    """Sum of current supply costs per product; NULL when every cost is NULL."""
    return latest.groupBy("product_id").agg(
        F.sum("supply_cost").cast("decimal(26,2)").alias("total_supply_cost")
    )


def supply_cost_conflicts(supplies: DataFrame) -> DataFrame:
    """(supply, product, moment) groups with two or more distinct non-NULL costs."""
    return (
        supplies.groupBy("supply_id", "product_id", "effective_at")
        .agg(
            F.count_distinct("supply_cost").alias("costs"),
            F.min("supply_cost").alias("min_cost"),
            F.max("supply_cost").alias("max_cost"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("costs") >= 2)
    )


def supply_cost_history(supplies: DataFrame) -> DataFrame:
    """Type-2 periods of cost per (supply_id, product_id).

    Versions at one moment collapse to the highest cost (NULL lowest); a new
    period starts wherever the cost differs from the previous version's.
    """
    per_moment = latest_per_key(
        supplies.select(*SUPPLY_KEY, "effective_at", "supply_cost"),
        (*SUPPLY_KEY, "effective_at"),
        (F.col("supply_cost").desc_nulls_last(),),
    )
    return type2_periods(per_moment, SUPPLY_KEY, "effective_at", ["supply_cost"]).select(
        *SUPPLY_KEY, "supply_cost", "valid_from", "valid_to", "is_current"
    )
