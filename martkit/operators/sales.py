"""Sold units beyond the item fact: repaired sales, costs on the day of sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import cents_to_dollars, margin_percent, month_start
from martkit.operators.relational import latest_per_key
from martkit.settings import bounded_broadcast

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def loose_code(sku: Column | str) -> Column:
    """A product code without regard to the case of a to z and to spaces around it."""
    return F.translate(F.trim(sku), _LOWER, _UPPER)


def match_products(skus: DataFrame, products: DataFrame, sku: str = "sku") -> DataFrame:
    """``skus`` with the code and price of the product each one means.

    An equal code counts first, else the only one that equals it loosely.  Adds
    ``product_id``, ``price`` (both NULL without a match) and ``candidates``, the number
    of codes that match loosely.
    """
    exact = products.groupBy(F.col("sku").alias("_sku")).agg(F.max("price").alias("_price"))
    loose = exact.groupBy(loose_code("_sku").alias("_code")).agg(
        F.count("*").alias("candidates"), F.min("_sku").alias("_only"), F.min("_price").alias("_only_price")
    )
    single = (F.col("candidates") == 1) & F.col("_sku").isNull()
    return (
        skus.join(bounded_broadcast(exact, bound_by=products), F.col(sku) == F.col("_sku"), "left")
        .join(bounded_broadcast(loose, bound_by=products), loose_code(sku) == F.col("_code"), "left")
        .select(
            *skus.columns,
            F.when(single, F.col("_only")).otherwise(F.col("_sku")).alias("product_id"),
            F.when(single, F.col("_only_price")).otherwise(F.col("_price")).alias("price"),
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
        )
    )


def checked_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item sold with its order and product, and why it can't be trusted.

    Of an order's rows the latest counts.  ``reject_reason`` is NULL for good rows, else
    the first of ``unknown_order``, ``no_product``, ``unknown_product`` and
    ``ambiguous_product`` (several codes match loosely, none exactly).
    """
    current = latest_per_key(
        orders, ["id"],
        (F.desc("ordered_at"), F.desc("order_total"), F.asc("store_id"), F.asc_nulls_last("customer")),
    ).select(
        F.col("id").alias("order_id"), F.col("customer").alias("customer_id"),
        F.col("store_id").alias("location_id"), "ordered_at", F.lit(True).alias("_known"),
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_order")
        .when(F.col("sku").isNull(), "no_product")
        .when(F.col("product_id").isNotNull(), F.lit(None))
        .when(F.col("candidates") == 0, "unknown_product")
        .otherwise("ambiguous_product")
    )
    sold = items.dropDuplicates(["id"]).join(current, "order_id", "left")
    return match_products(sold, products).select(
        F.col("id").alias("order_item_id"), "order_id", "customer_id", "location_id", "ordered_at", "product_id",
        cents_to_dollars("price").alias("unit_price"), reason.alias("reject_reason"),
    )


def costs_in_force(days: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """``days`` (``product_id`` and a day) joined to every supply's cost period of the
    product that is in force at the beginning of the day."""
    periods = history.withColumnRenamed("product_id", "_product")
    at = F.col(day).cast("timestamp_ntz")
    in_force = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return days.join(periods, (F.col("product_id") == F.col("_product")) & in_force).drop("_product")


def margins_at_sale(item_fact: DataFrame, history: DataFrame) -> DataFrame:
    """Per product and month: margins at current costs and at those of the day of sale.

    Items are added up per product and day before they meet the cost periods, so a
    popular product brings no more rows than it has days.
    """
    sold = item_fact.groupBy("product_id", F.to_date("order_date").alias("day")).agg(
        F.count("*").alias("units"), F.sum("revenue_per_item").alias("revenue"), F.sum("cost_per_item").alias("cost")
    )
    unit_costs = costs_in_force(sold.select("product_id", "day"), history, "day").groupBy("product_id", "day").agg(
        F.sum("supply_cost").alias("unit_cost")
    )
    money = "decimal(36,2)"
    at_sale = (F.coalesce("unit_cost", F.lit(0)).cast("decimal(16,2)") * F.col("units").cast("decimal(18,0)")).cast(money)
    months = sold.join(unit_costs, ["product_id", "day"], "left").groupBy("product_id", month_start("day").alias("month")).agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(26,2)").alias("revenue"),
        F.sum("cost").cast(money).alias("current_cost"),
        F.sum(at_sale).cast(money).alias("cost_at_sale"),
    )
    margin = lambda cost: margin_percent((F.col("revenue") - F.col(cost)).cast("decimal(30,2)"), "revenue")
    return months.withColumns(
        {"current_margin_percent": margin("current_cost"), "sale_margin_percent": margin("cost_at_sale")}
    )
