"""Data-quality jobs over the star schema: duplicate and NULL keys, orphan
references, amount mismatches, revenue reconciliation and the check suite."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import checks
from martkit.plans.models import StarSchema
from martkit.sources import publish_table


def _models(s: StarSchema) -> dict[str, DataFrame]:
    return {
        name: getattr(s, name)
        for name in (
            "stg_customers", "stg_locations", "stg_order_items", "stg_orders", "stg_products",
            "stg_supplies", "dim_customers", "dim_locations", "dim_products", "fct_order_items",
            "fct_orders",
        )
    }


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural-key values that occur more than once in each staged model."""
    s = StarSchema(spark, source_dir)
    keyed = [
        ("stg_customers", "customer_id", s.stg_customers, F.col("customer_id")),
        ("stg_locations", "location_id", s.stg_locations, F.col("location_id")),
        ("stg_order_items", "order_item_id", s.stg_order_items, F.col("order_item_id")),
        ("stg_orders", "order_id", s.stg_orders, F.col("order_id")),
        ("stg_products", "product_id", s.stg_products, F.col("product_id")),
        (
            "stg_supplies", "supply_id|product_id", s.stg_supplies,
            F.concat(F.col("supply_id"), F.lit("|"), F.col("product_id")),
        ),
    ]
    parts = [
        checks.check_unique(df, key).select(
            F.lit(model).alias("model"), F.lit(col).alias("key_column"), "key_value", "occurrences"
        )
        for model, col, df, key in keyed
    ]
    return reduce(DataFrame.unionByName, parts)


NULL_KEY_COLUMNS = (
    ("stg_customers", "customer_id"),
    ("stg_locations", "location_id"),
    ("stg_order_items", "order_item_id"),
    ("stg_order_items", "order_id"),
    ("stg_orders", "order_id"),
    ("stg_products", "product_id"),
    ("stg_supplies", "supply_uuid"),
    ("dim_customers", "customer_sk"),
    ("dim_locations", "location_sk"),
    ("dim_products", "product_sk"),
    ("fct_order_items", "customer_sk"),
    ("fct_order_items", "location_sk"),
    ("fct_order_items", "product_sk"),
    ("fct_orders", "customer_sk"),
    ("fct_orders", "location_sk"),
)


def null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every required key column, one pass per model."""
    models = _models(StarSchema(spark, source_dir))
    by_model: dict[str, list[str]] = {}
    for model, col in NULL_KEY_COLUMNS:
        by_model.setdefault(model, []).append(col)
    parts = []
    for model, cols in by_model.items():
        counts = models[model].agg(
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("null_rows")) for c in cols])
        ).alias("s")
        parts.append(
            counts.select(stacked).select(
                F.lit(model).alias("model"), "s.column", F.col("s.null_rows").cast("bigint").alias("null_rows")
            )
        )
    return reduce(DataFrame.unionByName, parts)


RELATIONSHIPS = (
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_orders", "location_id", "stg_locations", "location_id"),
    ("fct_order_items", "customer_sk", "dim_customers", "customer_sk"),
    ("fct_order_items", "location_sk", "dim_locations", "location_sk"),
    ("fct_order_items", "product_sk", "dim_products", "product_sk"),
    ("fct_orders", "customer_sk", "dim_customers", "customer_sk"),
    ("fct_orders", "location_sk", "dim_locations", "location_sk"),
)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values without a parent, on natural and surrogate keys."""
    models = _models(StarSchema(spark, source_dir))
    parts = []
    for child in dict.fromkeys(r[0] for r in RELATIONSHIPS):
        own = {col: (parent, field) for name, col, parent, field in RELATIONSHIPS if name == child}
        orphans = checks.orphan_values(models[child], {c: (models[parent], field) for c, (parent, field) in own.items()})
        names = [F.lit(x) for c, (parent, field) in own.items() for x in (c, f"{child}.{c} -> {parent}.{field}")]
        parts.append(
            orphans.select(F.create_map(*names)[F.col("column")].alias("relationship"), "child_value", "child_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose total minus tax differs from the subtotal, in cents."""
    o = StarSchema(spark, source_dir).sources["raw_orders"]
    diff = F.col("order_total") - F.col("tax_paid") - F.col("subtotal")
    return o.where(diff != 0).select(
        F.col("id").alias("order_id"),
        F.col("subtotal").alias("subtotal_cents"),
        F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
        diff.alias("difference_cents"),
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str, tolerance: str = "0.00") -> DataFrame:
    """Order-fact rows whose item revenue differs from the subtotal beyond ``tolerance``."""
    return checks.reconcile_revenue(StarSchema(spark, source_dir).fct_orders, "order_subtotal", tolerance)


def check_suite_results(models: dict[str, DataFrame]) -> DataFrame:
    return checks.run_checks(models, checks.MODEL_CHECKS)


def check_suite(spark: SparkSession, source_dir: str, env: str = "dev") -> DataFrame:
    """Run the 26 declared checks on models computed from the current
    sources and store the results as the environment's audit table."""
    results = check_suite_results(_models(StarSchema(spark, source_dir)))
    return publish_table(results, "check_results", "audit", env)
