"""Build jobs: bronze loading, the nightly model build with its data checks,
and a deferred development build of changed models only.

The model list below is in dependency order; each model names its
parents and how it is published.  A build walks the list once: tables are
written and their descendants read them back (cutting lineage at every
table), views are registered and recomputed when read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit import schemas
from martkit.operators import checks, marts
from martkit.operators.comparison import compare_tables
from martkit.plans import views
from martkit.settings import path_exists, shuffle_partitions
from martkit.sources.catalog import ENVIRONMENTS
from martkit.sources import SourceSet, layer_database, publish_table, publish_view, read_source, table_location


log = logging.getLogger(__name__)


class BuildFailed(RuntimeError):
    """Some models of a build failed; the others are published.

    ``report`` has a row for each model as the build's result would.
    """

    def __init__(self, failures: dict[str, Exception], report: list[tuple]):
        super().__init__("; ".join(f"{name}: {str(error).splitlines()[0]}" for name, error in failures.items()))
        self.failures, self.report = failures, report


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    materialization: str  # "view" or "table"
    parents: tuple[str, ...]
    build: str | Callable[[dict[str, DataFrame]], DataFrame]  # a view's SQL, or a function of the parents
    bucket_column: str | None = None  # of a table that is read again by this key


def _model(name, layer, mat, parents, fn, bucket_column=None) -> Model:
    return Model(name, layer, mat, tuple(parents), fn, bucket_column)


MODELS: tuple[Model, ...] = (
    _model("stg_customers", "bronze", "view", ["raw_customers"], views.STG_CUSTOMERS),
    _model("stg_locations", "bronze", "view", ["raw_stores"], views.STG_LOCATIONS),
    _model("stg_order_items", "bronze", "view", ["raw_items"], views.STG_ORDER_ITEMS),
    _model("stg_orders", "bronze", "view", ["raw_orders"], views.STG_ORDERS),
    _model("stg_products", "bronze", "view", ["raw_products"], views.STG_PRODUCTS),
    _model("stg_supplies", "bronze", "view", ["raw_supplies"], views.STG_SUPPLIES),
    _model(
        "product_supply_costs", "silver", "view", ["stg_supplies"],
        views.PRODUCT_SUPPLY_COSTS,
    ),
    _model("dim_customers", "silver", "table", ["stg_customers"], lambda m: marts.dim_customers(m["stg_customers"])),
    _model("dim_locations", "silver", "table", ["stg_locations"], lambda m: marts.dim_locations(m["stg_locations"])),
    _model(
        "dim_products", "silver", "table", ["stg_products", "product_supply_costs"],
        lambda m: marts.dim_products(m["stg_products"], m["product_supply_costs"]),
    ),
    _model(
        "fct_order_items", "silver", "table",
        ["stg_order_items", "stg_orders", "dim_products", "dim_customers", "dim_locations"],
        lambda m: marts.fct_order_items(
            m["stg_order_items"], m["stg_orders"], m["dim_products"], m["dim_customers"], m["dim_locations"]
        ),
        bucket_column="order_id",
    ),
    _model(
        "fct_orders", "silver", "table", ["fct_order_items", "stg_orders"],
        lambda m: marts.fct_orders(m["fct_order_items"], m["stg_orders"], items_by_order=True),
    ),
    _model("daily_spend", "gold", "view", ["warehouse_usage", "usage_rates"], views.DAILY_SPEND),
    _model("tool_queries", "gold", "view", ["query_log"], views.TOOL_QUERIES),
    _model("base_table_access", "gold", "view", ["access_log"], views.BASE_TABLE_ACCESS),
    _model("direct_table_access", "gold", "view", ["access_log"], views.DIRECT_TABLE_ACCESS),
    _model("credit_rates", "gold", "view", ["warehouse_size_rates"], views.CREDIT_RATES),
    _model("warehouse_type2_history", "gold", "view", ["warehouse_snapshots"], views.WAREHOUSE_TYPE2_HISTORY),
)

BUILD_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("materialization", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def descendants(names: Iterable[str], models: Sequence[Model] = MODELS) -> set[str]:
    """The named models and every model that depends on them."""
    out = set(names)
    for m in models:
        if any(p in out for p in m.parents):
            out.add(m.name)
    return out


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema])


def _marker(spark: SparkSession, env: str, run_id: str, model: str) -> str:
    return f"{table_location(spark, '_build_runs', 'audit', env)}/{run_id}/{model}"


def _relation(name: str, env: str) -> str:
    layer = next(m.layer for m in MODELS if m.name == name)
    return f"`{layer_database(layer, env)}`.`{name}`"


def missing_models(spark: SparkSession, names: Iterable[str], env: str) -> list[str]:
    """Those of the named models that an environment lacks."""
    return [name for name in names if not spark.catalog.tableExists(_relation(name, env).replace("`", ""))]


def build_models(
    spark: SparkSession,
    source_dir: str,
    env: str,
    select: set[str] | None = None,
    defer_to: str | None = None,
    run_id: str | None = None,
    changes: Mapping[str, str] | None = None,
) -> tuple[list[tuple[str, str, str, int | None]], dict[str, DataFrame], dict[str, Exception]]:
    """Build the models of ``select`` (all by default) into ``env``.

    A parent outside ``select`` is read from environment ``defer_to``.  ``changes``
    gives views other SQL than theirs.  A model whose build fails, and every model
    below it, is reported with NULL rows; the others still build, and the errors are
    logged and returned.  With ``run_id`` a finished table is marked, and a rerun with
    the same id reuses it instead of rebuilding.
    """
    sources = SourceSet(spark, source_dir)
    models = {m.name: m for m in MODELS}
    resolved: dict[str, DataFrame] = {}
    failed: set[str] = set()
    errors: dict[str, Exception] = {}
    report = []

    def home(name: str) -> str:
        return env if select is None or name in select else defer_to

    def frame(name: str) -> DataFrame:
        if name not in resolved:
            resolved[name] = spark.table(_relation(name, home(name))) if name in models else sources[name]
        return resolved[name]

    def relation(name: str) -> str:
        return _relation(name, home(name)) if name in models else sources.relation(name)

    for m in MODELS:
        if select is not None and m.name not in select:
            continue
        rows = None
        try:
            if not any(p in failed for p in m.parents):
                if m.materialization == "view":
                    text = (changes or {}).get(m.name, m.build).format(**{p: relation(p) for p in m.parents})
                    out = publish_view(spark, text, m.name, m.layer, env)
                else:
                    marker = _marker(spark, env, run_id, m.name) if run_id else None
                    if marker and path_exists(spark, marker) and not missing_models(spark, [m.name], env):
                        out = spark.table(_relation(m.name, env))
                    else:
                        bucket = (shuffle_partitions(spark), m.bucket_column) if m.bucket_column else None
                        out = publish_table(
                            m.build({p: frame(p) for p in m.parents}), m.name, m.layer, env, bucket_by=bucket
                        )
                        if marker:
                            spark.range(1).write.mode("overwrite").parquet(marker)
                rows = out.count()
                resolved[m.name] = out
        except Exception as error:
            log.error("model %s failed", m.name, exc_info=error)
            errors[m.name] = error
        if rows is None:
            failed.add(m.name)
        report.append((m.name, m.layer, m.materialization, rows))
    return report, resolved, errors


def nightly_build(spark: SparkSession, source_dir: str, env: str = "dev", run_id: str | None = None) -> DataFrame:
    """Build every model into ``env``, then run and store the data checks.

    ``env`` is ``dev`` or ``prd``.  Returns one row per model: layer,
    materialization and row count.  The checks read the freshly published tables
    and views, and those whose model failed are stored without a number of
    failures.  If any model failed, :class:`BuildFailed` is raised at the end.  A
    run that stopped is taken up again by giving its ``run_id``.
    """
    if env not in ENVIRONMENTS:
        raise ValueError(f"unknown environment {env!r}; expected one of {ENVIRONMENTS}")
    report, resolved, errors = build_models(spark, source_dir, env, run_id=run_id)
    runnable = [c for c in checks.MODEL_CHECKS if c.model in resolved and (c.parent is None or c.parent in resolved)]
    results = checks.run_checks(resolved, runnable)
    # A check that can't run has no number of failures, but is still listed.
    missing = [(c.model, c.column, c.kind, c.active, None) for c in checks.MODEL_CHECKS if c not in runnable]
    if missing:
        results = results.unionByName(spark.createDataFrame(missing, _nullable(results.schema)))
    publish_table(results, "check_results", "audit", env)
    if errors:
        raise BuildFailed(errors, report)
    return spark.createDataFrame(report, BUILD_SCHEMA)


def deferred_build(
    spark: SparkSession,
    source_dir: str,
    changed: Sequence[str],
    env: str = "dev",
    defer_to: str = "prd",
) -> DataFrame:
    """Build ``changed`` models and their descendants into ``env``; unchanged
    parent tables are read from ``defer_to``, which must have been built."""
    report, errors = _build_changes(spark, source_dir, dict.fromkeys(changed), env, defer_to)
    if errors:
        raise BuildFailed(errors, report)
    return spark.createDataFrame(report, BUILD_SCHEMA)


def _build_changes(spark, source_dir, changes, env, defer_to):
    """Build changed models and their descendants over the rest of ``defer_to``."""
    select = descendants(changes)
    outside = {p for m in MODELS if m.name in select for p in m.parents if p not in select}
    if missing := missing_models(spark, [m.name for m in MODELS if m.name in outside], defer_to):
        raise ValueError(f"environment {defer_to!r} lacks {missing}; build it first")
    texts = {name: text for name, text in changes.items() if text is not None}
    report, _, errors = build_models(spark, source_dir, env, select=select, defer_to=defer_to, changes=texts)
    return report, errors


#: Item staging that repairs product ids written in lower case or with spaces around them.
REPAIRED_ORDER_ITEMS = """
SELECT id AS order_item_id, order_id,
  translate(trim(sku), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_id
FROM {raw_items}
"""


def environment_diff(
    spark: SparkSession,
    source_dir: str,
    changes: Mapping[str, str] | None = None,
    env: str = "dev",
    against: str = "prd",
) -> DataFrame:
    """What changed views would change: the shop's models built with them and as they are.

    ``changes`` gives the new SQL of views by name (by default, item staging that
    repairs product ids).  They and their descendants are built into ``env`` and
    compared, row by row, with ``against``, which must have been built and is only
    read.  Models that don't depend on a change are those of ``against``.
    """
    changes = {"stg_order_items": REPAIRED_ORDER_ITEMS} if changes is None else changes
    if unknown := [name for name in changes if name not in {m.name for m in MODELS if m.materialization == "view"}]:
        raise ValueError(f"no views of the build: {unknown}")
    shop = [m.name for m in MODELS if m.layer != "gold"]
    if missing := missing_models(spark, shop, against):
        raise ValueError(f"environment {against!r} lacks {missing}; build it first")
    report, errors = _build_changes(spark, source_dir, changes, env, against)
    if errors:
        raise BuildFailed(errors, report)
    built = {name for name, *_ in report}
    rows = []
    for name in shop:
        production = spark.table(_relation(name, against))
        diff = compare_tables(production, spark.table(_relation(name, env)) if name in built else None)
        rows.append(diff.select(F.lit(name).alias("model"), "*"))
    return reduce(DataFrame.union, rows).toDF(
        "model", "production_rows", "development_rows", "only_in_production", "only_in_development"
    )


def dev_deferred_build(spark: SparkSession, source_dir: str, changed: Sequence[str] = ("dim_products",)) -> DataFrame:
    """Rebuild a changed model and its descendants in ``dev``, reading all other
    tables from ``prd``.  Production is only read; where its tables are missing
    this raises."""
    return deferred_build(spark, source_dir, changed, "dev", "prd")


LOAD_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("rows", T.LongType())])


# Order-keyed sources and the column they are bucketed on when loaded with
# buckets, so the item fact joins them without shuffling the items.
ORDER_BUCKET_COLUMNS = {"raw_orders": "id", "raw_items": "order_id"}


def load_shop_sources(
    spark: SparkSession, source_dir: str, env: str = "dev", buckets: int | None = None
) -> DataFrame:
    """Load the six raw shop sources into bronze tables, values unchanged.

    Each source is read with its declared schema (a missing or retyped
    column fails the load) and written as a bronze table of the same name.
    With ``buckets``, orders and items are bucketed by order id; a build that
    reads ``catalog:<env>_bronze`` then joins items to orders without
    shuffling the items.
    """
    counts = []
    for name in schemas.SHOP_SOURCES:
        bucket = (buckets, ORDER_BUCKET_COLUMNS[name]) if buckets and name in ORDER_BUCKET_COLUMNS else None
        table = publish_table(read_source(spark, source_dir, name), name, "bronze", env, bucket_by=bucket)
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, LOAD_SCHEMA)
