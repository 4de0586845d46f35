"""Retail analysis jobs over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import margin_percent, month_start
from martkit.plans.models import StarSchema
from martkit.settings import bounded_broadcast
from martkit.sources import SourceSet


def product_margin_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """All products, dense-ranked by margin (1 = best); equal margins share a rank.

    The product dimension is a bounded catalog, so the global ranking window
    runs on one partition of at most a catalog's rows.
    """
    d = StarSchema(spark, source_dir).dim_products
    w = Window.orderBy(F.col("profit_margin_percent").desc())
    return d.select(
        F.dense_rank().over(w).cast("int").alias("margin_rank"),
        "product_id", "product_name", "product_type", "product_price", "supply_cost",
        "profit_per_unit", "profit_margin_percent",
    )


def monthly_store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, cost, profit and margin per store and month."""
    f = StarSchema(spark, source_dir).fct_orders
    agg = f.groupBy("location_id", month_start("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_total_revenue").alias("order_total_revenue"),
        F.sum("calculated_revenue").alias("calculated_revenue"),
        F.sum("total_supply_cost").alias("total_supply_cost"),
        F.sum("total_profit").alias("total_profit"),
    )
    return agg.select(
        "location_id", "month", "orders",
        F.col("order_total_revenue").cast("decimal(26,2)").alias("order_total_revenue"),
        F.col("calculated_revenue").cast("decimal(36,2)").alias("calculated_revenue"),
        F.col("total_supply_cost").cast("decimal(38,2)").alias("total_supply_cost"),
        F.col("total_profit").cast("decimal(38,2)").alias("total_profit"),
        margin_percent("total_profit", "calculated_revenue").alias("profit_margin_percent"),
    )


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer of the order fact: orders, first and last day, revenue, profit."""
    s = StarSchema(spark, source_dir)
    per_customer = s.fct_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("order_total_revenue").cast("decimal(26,2)").alias("order_total_revenue"),
        F.sum("calculated_revenue").cast("decimal(36,2)").alias("calculated_revenue"),
        F.sum("total_profit").cast("decimal(38,2)").alias("total_profit"),
    )
    names = s.stg_customers.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "orders", "first_order_date", "last_order_date",
        "order_total_revenue", "calculated_revenue", "total_profit",
    )


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no item-fact row: no items, or only NULL or unknown skus.

    An order has item-fact rows exactly when one of its items names a known
    product, so membership is decided on the items alone (matched against
    the broadcast product catalog) without building the fact.
    """
    s = StarSchema(spark, source_dir)
    known = bounded_broadcast(
        s.stg_products.select("product_id", F.lit(True).alias("_known")), bound_by=s.sources.rows("raw_products")
    )
    per_order_items = (
        s.stg_order_items.join(known, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("raw_item_rows"),
            F.max(F.coalesce("_known", F.lit(False))).alias("_has_fact"),
        )
    )
    raw = s.sources["raw_orders"]
    latest = raw.groupBy(F.col("id").alias("order_id")).agg(
        F.max(F.struct("ordered_at", "order_total", "store_id")).alias("_v")
    )
    stg = latest.select(
        "order_id",
        F.col("_v.store_id").alias("location_id"),
        F.to_date("_v.ordered_at").cast("timestamp_ntz").alias("ordered_at"),
        (F.col("_v.order_total").cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)"))
        .cast("decimal(16,2)").alias("order_total"),
    )
    joined = stg.join(per_order_items, "order_id", "left")
    return joined.where(~F.coalesce(F.col("_has_fact"), F.lit(False))).select(
        "order_id", "location_id", "ordered_at", "order_total",
        F.coalesce(F.col("raw_item_rows"), F.lit(0)).cast("bigint").alias("raw_item_rows"),
    )


def order_revenue_by_product_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals by the product types of their items, each order once per type.

    Joining orders to items fans out; instead the distinct (order, type) pairs
    meet the distinct (order, total) pairs, which yields exactly the distinct
    (type, order, total) combinations.  Only distinct sets matter here, so
    repeated customer or store rows (which multiply fact rows) cannot change
    the result, and the sets come straight from the priced items of existing
    orders: no customer or store join is needed.
    """
    s = StarSchema(spark, source_dir)
    prod = bounded_broadcast(
        s.dim_products.select("product_id", "product_type", F.col("product_price").alias("revenue_per_item")),
        bound_by=s.sources.rows("raw_products"),
    )
    order_ids = s.stg_orders.select("order_id").distinct()
    items = (
        s.stg_order_items.join(prod, "product_id", "inner")
        .join(order_ids, "order_id", "left_semi")
        .select("order_id", "order_item_id", "product_type", "revenue_per_item")
    )
    types = items.select("order_id", "product_type").distinct()
    totals = s.stg_orders.select("order_id", F.col("order_total").alias("order_total_revenue")).distinct()
    per_type = types.join(totals, "order_id").groupBy("product_type").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_total_revenue").cast("decimal(26,2)").alias("total_revenue"),
    )
    item_rev = (
        items.select(F.col("product_type").alias("_type"), "order_item_id", "revenue_per_item")
        .distinct()
        .groupBy("_type")
        .agg(F.sum("revenue_per_item").cast("decimal(26,2)").alias("item_revenue"))
    )
    return per_type.join(item_rev, F.col("product_type").eqNullSafe(F.col("_type")), "full").select(
        F.coalesce(F.col("product_type"), F.col("_type")).alias("product_type"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "total_revenue",
        "item_revenue",
    )


def item_revenue_by_store_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item metrics by store name and product type reached through surrogate keys."""
    s = StarSchema(spark, source_dir)
    loc = bounded_broadcast(
        s.dim_locations.select("location_sk", "location_name"), bound_by=s.sources.rows("raw_stores")
    )
    prod = bounded_broadcast(
        s.dim_products.select("product_sk", F.col("product_type").alias("_dim_type")),
        bound_by=s.sources.rows("raw_products"),
    )
    f = s.fct_order_items.drop("product_type")
    joined = f.join(loc, "location_sk", "left").join(prod, "product_sk", "left")
    return joined.groupBy("location_name", F.col("_dim_type").alias("product_type")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("revenue_per_item").cast("decimal(26,2)").alias("total_revenue"),
        F.sum("cost_per_item").cast("decimal(36,2)").alias("total_cost"),
        F.sum("profit_per_item").cast("decimal(37,2)").alias("total_profit"),
        F.avg("profit_margin_percent").alias("avg_profit_margin"),
    )


def margin_comparison_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratio-of-sums margin, mean item margin and mean order margin per month."""
    s = StarSchema(spark, source_dir)
    items = s.fct_order_items.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("profit_per_item").alias("_p"),
        F.sum("revenue_per_item").alias("_r"),
        F.avg("profit_margin_percent").alias("item_margin"),
    )
    orders = s.fct_orders.groupBy(month_start("order_date").alias("_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.avg("profit_margin_percent").alias("order_margin"),
    )
    return items.join(orders, F.col("month").eqNullSafe(F.col("_month")), "full").select(
        F.coalesce(F.col("month"), F.col("_month")).alias("month"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        margin_percent("_p", "_r").alias("ratio_margin"),
        "item_margin",
        "order_margin",
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer of the order fact: order days, item revenue and profit to
    date, profit per order, and the mean gap in days between consecutive
    order days (the span over the number of gaps; NULL with one order day)."""
    f = StarSchema(spark, source_dir).fct_orders
    per_customer = f.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.to_date("order_date")).alias("order_days"),
        F.min(F.to_date("order_date")).alias("first_order_day"),
        F.max(F.to_date("order_date")).alias("last_order_day"),
        F.sum("calculated_revenue").cast("decimal(36,2)").alias("calculated_revenue"),
        F.sum("total_profit").cast("decimal(38,2)").alias("total_profit"),
    )
    gaps = F.col("order_days") - F.lit(1)
    return per_customer.select(
        "customer_id", "orders", "order_days", "first_order_day", "last_order_day",
        "calculated_revenue", "total_profit",
        F.try_divide(F.col("total_profit").cast("double"), F.col("orders").cast("double")).alias("profit_per_order"),
        F.when(gaps > 0, F.datediff("last_order_day", "first_order_day") / gaps).alias("mean_days_between_orders"),
    )


def store_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each store's customers, by the month of their first order
    there, who order there again in each later month that the store has orders."""
    orders = SourceSet(spark, source_dir)["raw_orders"].select(
        F.col("store_id").alias("location_id"), "customer", month_start("ordered_at").alias("order_month")
    ).distinct()
    first = F.min("order_month").over(Window.partitionBy("location_id", "customer"))
    visits = orders.where(F.col("customer").isNotNull()).withColumn("cohort_month", first)
    counts = visits.groupBy("location_id", "cohort_month", "order_month").agg(F.count("*").alias("customers"))
    # In a cohort's own month all its customers order.
    cohorts = counts.where("order_month = cohort_month").select(
        "location_id", "cohort_month", F.col("customers").alias("cohort_customers")
    )
    later = cohorts.join(orders.select("location_id", "order_month").distinct(), "location_id").where("order_month > cohort_month")
    returning = F.coalesce("customers", F.lit(0))
    return later.join(counts, ["location_id", "cohort_month", "order_month"], "left").select(
        "location_id", "cohort_month", "order_month", "cohort_customers",
        returning.alias("returning_customers"), (returning / F.col("cohort_customers")).alias("retention"),
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products by the orders that contain both, and how many times
    more there are than if products met by chance (lift).

    An order pairs its distinct products, so one with very many units of a
    product is no larger than others.
    """
    s = SourceSet(spark, source_dir)
    products = bounded_broadcast(s["raw_products"].select("sku").distinct(), bound_by=s["raw_products"])
    bought = (
        s["raw_items"].select("order_id", "sku").join(products, "sku", "left_semi").distinct()
        .join(s["raw_orders"].select(F.col("id").alias("order_id")), "order_id", "left_semi")
    )
    total = bought.select("order_id").distinct().count()
    pairs = (
        bought.toDF("order_id", "product_a").join(bought.toDF("order_id", "product_b"), "order_id")
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    single = bought.groupBy("sku").agg(F.count("*").alias("orders"))
    return (
        pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )
