"""Jobs on sold units: repaired sales, margins at the time of sale, use of supplies,
products without sales and expected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import week_start
from martkit.operators import costs, forecasting, sales
from martkit.plans.models import StarSchema
from martkit.settings import cut_lineage
from martkit.sources import SourceSet, publish_table


def clean_sales(spark: SparkSession, source_dir: str, env: str = "dev") -> DataFrame:
    """Repair the shop's sales into one trustworthy row per item sold.

    Good rows go to the table ``clean_sales`` of the silver layer, and those that can't
    be repaired, with the reason, to ``rejected_sales`` of the audit layer.  Returns both.
    """
    s = SourceSet(spark, source_dir)
    checked = cut_lineage(sales.checked_sales(s["raw_items"], s["raw_orders"], s["raw_products"]))
    good = publish_table(checked.where("reject_reason IS NULL"), "clean_sales", "silver", env)
    return good.unionByName(publish_table(checked.where("reject_reason IS NOT NULL"), "rejected_sales", "audit", env))


def sale_time_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margins per product and month at the supply costs of the day of sale, beside
    the reported margins, which use current costs."""
    s = StarSchema(spark, source_dir)
    return sales.margins_at_sale(s.fct_order_items, costs.supply_cost_history(s.stg_supplies))


def supply_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many portions of each supply every store uses per week, and their cost, to
    plan purchases.  A unit uses a portion of each supply that its product has that day."""
    s = StarSchema(spark, source_dir)
    sold = sales.checked_sales(s.sources["raw_items"], s.sources["raw_orders"], s.sources["raw_products"])
    days = sold.where("reject_reason IS NULL").groupBy("location_id", "product_id", F.to_date("ordered_at").alias("day"))
    used = sales.costs_in_force(days.agg(F.count("*").alias("units")), costs.supply_cost_history(s.stg_supplies), "day")
    supplies = s.sources["raw_supplies"].groupBy(F.col("id").alias("supply_id")).agg(
        F.min("name").alias("supply_name"), F.bool_or("perishable").alias("is_perishable")
    )
    cost = F.sum(F.col("supply_cost") * F.col("units").cast("decimal(18,0)")).cast("decimal(26,2)")
    weeks = used.groupBy("location_id", week_start("day").alias("week"), "supply_id").agg(
        F.sum("units").alias("portions"), cost.alias("cost")
    )
    return weeks.join(supplies, "supply_id").select(
        "location_id", "week", "supply_id", "supply_name", "is_perishable", "portions", "cost"
    )


def stale_catalog_products(spark: SparkSession, source_dir: str, months: int = 3) -> DataFrame:
    """Products that no order of the latest months contains, with their last sale."""
    s = SourceSet(spark, source_dir)
    orders = s["raw_orders"].groupBy(F.col("id").alias("order_id")).agg(F.max("ordered_at").alias("sold_at"))
    skus = s["raw_items"].select("order_id", "sku").where("sku IS NOT NULL").distinct()
    last = skus.join(orders, "order_id").groupBy("sku").agg(F.max("sold_at").alias("last_sold_at"))
    end = s["raw_orders"].agg(F.max("ordered_at")).first()[0]
    begin = F.add_months(F.to_date(F.lit(end).cast("timestamp_ntz")), -months).cast("timestamp_ntz")
    return s["raw_products"].join(last, "sku", "left").where(
        F.col("last_sold_at").isNull() | (F.col("last_sold_at") < begin)
    ).select(F.col("sku").alias("product_id"), F.col("name").alias("product_name"), F.col("type").alias("product_type"), "last_sold_at")


def store_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected orders per store and day for the next four weeks, and a backtest on
    the latest four, to plan staff and supplies."""
    orders = SourceSet(spark, source_dir)["raw_orders"].withColumn("day", F.to_date("ordered_at"))
    counts = cut_lineage(forecasting.daily_counts(orders, "store_id", "day", "id"))
    return forecasting.forecast_with_backtest(counts).select(
        F.col("series").alias("location_id"), "day", "kind", F.col("actual").alias("actual_orders"),
        F.col("expected").alias("expected_orders"),
    )
