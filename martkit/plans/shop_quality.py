"""Data-quality reports on the shop sources: stores taking orders before
they open, customer ids recorded under several names, and orders that
arrive after later-dated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import days_between, month_start
from martkit.operators.arrivals import late_rows, with_file_position
from martkit.plans.models import StarSchema
from martkit.schemas import RAW_ORDERS
from martkit.settings import bounded_broadcast
from martkit.sources.readers import conform


def store_opening_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month, orders dated before the store's opening day.

    Such orders point at a wrong opening date or a wrong store id.  Orders
    of unknown stores are not counted.
    """
    s = StarSchema(spark, source_dir)
    stores = bounded_broadcast(
        s.stg_locations.select("location_id", "location_name", "opened_date"), bound_by=s.sources.rows("raw_stores")
    )
    early = s.stg_orders.join(stores, "location_id").where(F.col("ordered_at") < F.col("opened_date"))
    return early.groupBy("location_id", "location_name", "opened_date", month_start("ordered_at").alias("month")).agg(
        F.count_distinct("order_id").alias("early_orders"),
        F.count(F.lit(1)).alias("early_rows"),
        F.min("ordered_at").alias("first_order_date"),
    )


def customer_name_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids recorded under two or more names (NULL counts as a name),
    one row per (id, name) with its row count and the id's number of names."""
    c = StarSchema(spark, source_dir).stg_customers
    per_name = c.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("rows"))
    per_id = per_name.groupBy("customer_id").agg(F.count(F.lit(1)).alias("names"))
    return per_name.join(per_id.where(F.col("names") >= 2), "customer_id").select(
        "customer_id", "customer_name", "rows", "names"
    )


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows that arrive after a later-dated order row, in file order,
    with how late they are; this sizes the look-back an incremental load
    needs."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/raw_orders.parquet")
    conform(raw, RAW_ORDERS, "raw_orders")
    positioned = with_file_position(raw).select("id", "store_id", "ordered_at", "_file", "_row")
    late = late_rows(positioned, "ordered_at")
    return late.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        "ordered_at",
        "latest_before",
        days_between("ordered_at", "latest_before").alias("days_late"),
        F.col("_row").alias("file_row"),
    )
