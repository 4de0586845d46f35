"""Metric jobs: the declared metrics of each model by its natural reporting
dimensions, evaluated through :func:`martkit.operators.metrics.metric_query`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import dollars_in_thousands, time_grain
from martkit.operators.metrics import Dim, Metric, metric_query
from martkit.plans.models import StarSchema
from martkit.plans.monitoring import UsageModels


class MetricModels(dict):
    """Name-to-DataFrame mapping of every model the metric layer can read,
    built lazily so a query only plans the models it touches."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self._star = StarSchema(spark, source_dir)
        self._usage = UsageModels(spark, source_dir)

    def __missing__(self, name: str) -> DataFrame:
        source = self._star if hasattr(type(self._star), name) else self._usage
        df = getattr(source, name)
        self[name] = df
        return df


def _month(ref: str) -> Dim:
    return Dim(ref, grain="MONTH", alias="month")


def order_count_and_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        ["stg_orders.total_order_count", "stg_orders.total_sales"],
        by=[_month("stg_orders.ordered_at")],
    )


def supply_cost_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        [
            Metric("products", "product_supply_costs", None, "count"),
            "product_supply_costs.total_supply_cost_sum",
            "product_supply_costs.avg_supply_cost",
        ],
    ).select(
        "products",
        F.col("total_supply_cost_sum").cast("decimal(36,2)").alias("total_supply_cost_sum"),
        "avg_supply_cost",
    )


def location_tax_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        [Metric("locations", "dim_locations", None, "count"), "dim_locations.avg_tax_rate"],
        by=[Dim("dim_locations.opened_date", alias="opened_year", transform=lambda c: F.year(c).cast("int"))],
    )


def product_metrics_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        [
            "dim_products.total_product_price", "dim_products.avg_product_price",
            "dim_products.total_supply_cost", "dim_products.avg_supply_cost",
            "dim_products.total_profit_per_unit", "dim_products.avg_profit_per_unit",
            "dim_products.avg_profit_margin",
        ],
        by=["dim_products.product_type"],
    )


ITEM_METRICS = (
    "total_unit_price", "avg_unit_price", "total_unit_supply_cost", "avg_unit_supply_cost",
    "total_revenue", "avg_revenue_per_item", "total_cost", "avg_cost_per_item", "total_profit",
    "avg_profit_per_item", "avg_profit_margin",
)


def item_metrics_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        [f"fct_order_items.{m}" for m in ITEM_METRICS],
        by=["fct_order_items.product_type", _month("fct_order_items.order_date")],
    )


ORDER_METRICS = (
    "total_revenue", "avg_order_revenue", "total_subtotal", "avg_subtotal", "total_tax", "avg_tax",
    "total_items", "avg_items_per_order", "total_orders", "total_calculated_revenue",
    "avg_calculated_revenue", "total_supply_cost_sum", "avg_supply_cost", "total_profit_sum",
    "avg_profit", "avg_profit_margin", "avg_item_profit_margin",
)


def order_metrics_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    out = metric_query(
        MetricModels(spark, source_dir),
        [f"fct_orders.{m}" for m in ORDER_METRICS],
        by=["fct_orders.location_id", _month("fct_orders.order_date")],
    )
    return out.withColumn(
        "total_supply_cost_sum", F.col("total_supply_cost_sum").cast("decimal(38,2)")
    ).withColumn("total_profit_sum", F.col("total_profit_sum").cast("decimal(38,2)"))


DATE_REPORT_GRAINS = ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR")


def revenue_by_time_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order revenue and count at every date grain, from one scan of the order fact."""
    f = StarSchema(spark, source_dir).fct_orders
    periods = F.explode(
        F.array(
            *[
                F.struct(F.lit(g).alias("grain"), time_grain("order_date", g).alias("period_start"))
                for g in DATE_REPORT_GRAINS
            ]
        )
    ).alias("_p")
    return (
        f.select(periods, "order_id", "order_total_revenue", "calculated_revenue")
        .groupBy(F.col("_p.grain").alias("grain"), F.col("_p.period_start").alias("period_start"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("order_total_revenue").cast("decimal(26,2)").alias("total_revenue"),
            F.sum("calculated_revenue").cast("decimal(36,2)").alias("calculated_revenue"),
        )
    )


def formatted_sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per store, also rendered as dollars in thousands."""
    s = StarSchema(spark, source_dir)
    sales = metric_query(MetricModels(spark, source_dir), ["stg_orders.total_sales"], by=["stg_orders.location_id"])
    names = s.stg_locations.groupBy("location_id").agg(F.min("location_name").alias("location_name"))
    return sales.join(names, "location_id", "left").select(
        "location_id", "location_name", "total_sales",
        dollars_in_thousands("total_sales").alias("total_sales_display"),
    )


def daily_spend_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        [
            f"daily_spend.{m}"
            for m in (
                "total_usage", "avg_usage", "total_usage_net_cloud_services", "avg_usage_net_cloud_services",
                "total_spend", "avg_spend", "total_spend_net_cloud_services", "avg_spend_net_cloud_services",
                "avg_usage_rate",
            )
        ],
        by=[_month("daily_spend.date"), "daily_spend.service"],
    ).withColumn("total_usage", F.col("total_usage").cast("decimal(38,9)")).withColumn(
        "total_usage_net_cloud_services", F.col("total_usage_net_cloud_services").cast("decimal(38,9)")
    )


def tool_query_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        [
            Metric("queries", "tool_queries", None, "count"),
            "tool_queries.total_elapsed_time_sum", "tool_queries.avg_elapsed_time",
            "tool_queries.total_bytes_scanned", "tool_queries.avg_bytes_scanned",
            "tool_queries.total_credits_used_cloud_services", "tool_queries.avg_credits_used_cloud_services",
        ],
        by=["tool_queries.dbt_node_name"],
    ).withColumn(
        "total_credits_used_cloud_services", F.col("total_credits_used_cloud_services").cast("decimal(38,9)")
    )


def base_access_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        ["base_table_access.count_unique_id"],
        by=["base_table_access.full_table_name", _month("base_table_access.query_start_time")],
    )


def direct_access_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        ["direct_table_access.count_unique_id"],
        by=["direct_table_access.full_table_name", _month("direct_table_access.query_start_time")],
    )


def credit_rate_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_query(
        MetricModels(spark, source_dir),
        [
            Metric("sizes", "credit_rates", None, "count"),
            "credit_rates.avg_credits_per_hour", "credit_rates.avg_credits_per_minute",
            "credit_rates.avg_credits_per_second",
        ],
        by=["credit_rates.warehouse_type"],
    )


def metric_query_example(spark: SparkSession, source_dir: str) -> DataFrame:
    """A request spanning two facts through a one-to-many join.

    Order revenue and order count (owned by the order fact) next to item
    revenue and profit (owned by the item fact), by product type and month.
    The order metrics cross the order-to-item join, so every order version
    counts once per product type and month, not once per item.
    """
    return metric_query(
        MetricModels(spark, source_dir),
        [
            "fct_orders.total_revenue", "fct_orders.total_orders",
            "fct_order_items.total_cost", "fct_order_items.total_profit",
        ],
        by=["dim_products.product_type", _month("fct_order_items.order_date")],
    )
