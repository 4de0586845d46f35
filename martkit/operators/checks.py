"""Data checks: uniqueness, completeness, relationships, expressions and
revenue reconciliation, plus a suite runner that reports failure counts.

The row-level checks return the violating rows or values, so an empty result
passes.  Every check aggregates before it joins, so a shuffle carries one row
per distinct value rather than one per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, key: Column | str) -> DataFrame:
    """Non-NULL key values occurring in two or more rows: ``key_value, occurrences``."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        df.select(k.cast("string").alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values without an equal parent value: ``child_value, child_rows``."""
    counted = (
        child.select(F.col(col).alias("child_value"))
        .where(F.col("child_value").isNotNull())
        .groupBy("child_value")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(field).alias("_parent")).where(F.col("_parent").isNotNull())
    return counted.join(parents, counted["child_value"] == parents["_parent"], "left_anti")


def orphan_values(child: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """:func:`check_relationships` for several columns, as text: ``column, child_value, child_rows``.

    ``references`` gives the parent and its column for each column of ``child``, which
    is worked out once for all of them.
    """
    parents = reduce(
        DataFrame.union,
        [parent.select(F.lit(c), F.col(field).cast("string")) for c, (parent, field) in references.items()],
    ).toDF("column", "value")
    found = _key_counts(child, list(references)).where(F.col("value").isNotNull())
    return found.join(parents, ["column", "value"], "left_anti").toDF("column", "child_value", "child_rows")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL is not a failure)."""
    return df.where(~predicate)


def reconcile_revenue(
    order_fact: DataFrame, against: str = "order_subtotal", tolerance: float | str = "0.00"
) -> DataFrame:
    """Order-fact rows whose item revenue differs from a header amount by more
    than ``tolerance`` dollars.  Item revenue excludes tax, hence the subtotal."""
    diff = (F.col("calculated_revenue") - F.col(against)).cast("decimal(27,2)")
    return order_fact.where(F.abs(diff) > F.lit(str(tolerance)).cast("decimal(18,2)")).select(
        "order_id", against, "calculated_revenue", diff.alias("difference"), "item_count"
    )


@dataclass(frozen=True)
class Check:
    """One declared data check on ``model.column``.

    ``kind`` is ``unique``, ``not_null``, ``relationships`` (to
    ``parent.parent_column``) or ``expression`` (``predicate`` as SQL).
    """

    model: str
    column: str
    kind: str
    active: bool = True
    parent: str | None = None
    parent_column: str | None = None
    predicate: str | None = None


def _key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, rows)`` for every value of the listed columns, from
    one pass over ``df``: each row fans out to one (column, value) pair per
    column and the counts combine on the map side."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("_p")
    return (
        df.select(pairs)
        .groupBy(F.col("_p.column").alias("column"), F.col("_p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _model_failures(
    model: str, model_checks: Sequence[Check], models: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """``(column, check, failures)`` rows of one model's checks.

    Unique, not-null and relationship failures are counted together, from one
    count of the checked columns' values in which each value is marked if a
    parent has it.  So the model is computed once however many checks it has.
    Values and those of the parents are counted in one shuffle, in which an MD5
    digest stands for each value, as most are long ids.
    """
    df = models[model]
    keyed = [c for c in model_checks if c.kind in ("unique", "not_null", "relationships")]
    out: list[DataFrame] = []
    if keyed:
        digest = lambda name: F.unhex(F.md5(F.col(name).cast("string")))
        own = F.array(*[F.struct(F.lit(c), digest(c)) for c in sorted({c.column for c in keyed})])
        values = [df.select(F.inline(own)).select("*", F.lit(1), F.lit(None).cast("boolean"))]
        values += [
            models[c.parent].select(F.lit(c.column), digest(c.parent_column), F.lit(0), F.lit(True))
            for c in keyed if c.kind == "relationships"
        ]
        counts = (
            reduce(DataFrame.union, values)
            .toDF("column", "value", "rows", "in_parent")
            .groupBy("column", "value")
            .agg(F.sum("rows").alias("rows"), F.max("in_parent").alias("in_parent"))
        )
        given = F.col("value").isNotNull()
        failures = {
            "unique": F.count(F.when(given & (F.col("rows") >= 2), 1)),
            "not_null": F.sum(F.when(~given, F.col("rows")).otherwise(0)),
            "relationships": F.sum(F.when(given & F.col("in_parent").isNull(), F.col("rows")).otherwise(0)),
        }
        sums = counts.groupBy("column").agg(*[n.alias(kind) for kind, n in failures.items()])
        kinds = F.array(*[F.struct(F.lit(kind).alias("check"), F.col(kind).alias("failures")) for kind in failures])
        out.append(sums.select("column", F.explode(kinds).alias("found")).select("column", "found.failures", "found.check"))
    for c in model_checks:
        if c.kind == "expression":
            out.append(
                df.agg(F.count(F.when(~F.expr(c.predicate), 1)).alias("failures")).select(
                    F.lit(c.column).alias("column"), "failures", F.lit("expression").alias("check")
                )
            )
    return out


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One ``(model, column, check, active, failures)`` row per check.

    Each model is computed once for all of its key checks; a check with no
    failing value reports 0.
    """
    for c in checks:
        if c.kind not in ("unique", "not_null", "relationships", "expression"):
            raise ValueError(f"unknown check kind {c.kind!r}")
    spark = next(iter(models.values())).sparkSession
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    found = [
        part.select(F.lit(model).alias("model"), "column", "check", "failures")
        for model, mc in by_model.items()
        for part in _model_failures(model, mc, models)
    ]
    declared = spark.createDataFrame(
        [(c.model, c.column, c.kind, c.active) for c in checks],
        "model string, column string, check string, active boolean",
    )
    counted = reduce(DataFrame.unionByName, found)
    return declared.join(counted, ["model", "column", "check"], "left").select(
        "model", "column", "check", "active",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def _key_checks(model: str, column: str, active: bool) -> list[Check]:
    return [Check(model, column, "unique", active), Check(model, column, "not_null", active)]


# The declared checks of the models: 11 active on the dimensions and facts, and
# 15 declared but disabled on the staged models.
MODEL_CHECKS: tuple[Check, ...] = (
    *_key_checks("dim_customers", "customer_sk", True),
    *_key_checks("dim_locations", "location_sk", True),
    *_key_checks("dim_products", "product_sk", True),
    Check("fct_order_items", "customer_sk", "relationships", True, "dim_customers", "customer_sk"),
    Check("fct_order_items", "location_sk", "relationships", True, "dim_locations", "location_sk"),
    Check("fct_order_items", "product_sk", "relationships", True, "dim_products", "product_sk"),
    Check("fct_orders", "customer_sk", "relationships", True, "dim_customers", "customer_sk"),
    Check("fct_orders", "location_sk", "relationships", True, "dim_locations", "location_sk"),
    *_key_checks("stg_customers", "customer_id", False),
    *_key_checks("stg_locations", "location_id", False),
    *_key_checks("stg_order_items", "order_item_id", False),
    *_key_checks("stg_orders", "order_id", False),
    *_key_checks("stg_products", "product_id", False),
    *_key_checks("stg_supplies", "supply_uuid", False),
    Check("stg_order_items", "order_id", "not_null", False),
    Check("stg_order_items", "order_id", "relationships", False, "stg_orders", "order_id"),
    Check(
        "stg_orders", "order_total", "expression", False,
        predicate="order_total - tax_paid = subtotal",
    ),
)
