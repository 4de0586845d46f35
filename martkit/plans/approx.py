"""Approximate aggregates with stated error bounds.

Distinct counts use DataSketches HLL sketches and quantiles use
Greenwald-Khanna summaries; both merge partial per-task sketches, so a hot
group never sends its raw rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import month_start
from martkit.plans.monitoring import UsageModels
from martkit.sources import SourceSet

# log2 of the distinct-count sketch's register count.  At 2^14 registers the
# relative standard error of large counts is about 0.8%, so 5% is over six
# standard errors; small groups stay in the sketch's exact list mode, where
# a plain HyperLogLog would already be off by one on a dozen values.
SKETCH_LG_K = 14
# Quantile summary accuracy: the rank error is at most n / accuracy, far
# inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct non-NULL values; 0 for none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)), F.lit(0)).cast("double")


def approx_distinct_customers_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = SourceSet(spark, source_dir)["raw_orders"]
    return orders.groupBy(F.col("store_id").alias("location_id"), month_start("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        approx_distinct("customer").alias("approx_customers"),
    )


def approx_query_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile elapsed time per warehouse, copies once."""
    log = SourceSet(spark, source_dir)["query_log"].select("query_id", "warehouse_name", "total_elapsed_time")
    q = F.percentile_approx("total_elapsed_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_wh = log.dropDuplicates(["query_id"]).groupBy("warehouse_name").agg(
        F.count(F.lit(1)).alias("queries"), q.alias("_q")
    )
    return per_wh.select(
        "warehouse_name", "queries",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"),
    )


def approx_distinct_table_readers(spark: SparkSession, source_dir: str) -> DataFrame:
    access = UsageModels(spark, source_dir).base_table_access
    return access.groupBy("full_table_name", month_start("query_start_time").alias("month")).agg(
        approx_distinct("user_name").alias("approx_users"),
        approx_distinct("query_id").alias("approx_queries"),
    )
