"""Usage and cost monitoring over warehouse logs.

Inputs are metering rows, a daily rate sheet, the query log, the table
access log, warehouse snapshots and a credit-rate map.  Exact repeated
deliveries are removed before anything is summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions import surrogate_key
from martkit.operators.relational import asof_join, type2_periods
from martkit.settings import bounded_broadcast

# Usage type of metering rows that adjust for included cloud-service usage.
ADJUSTMENT_USAGE_TYPE = "adjustment for included cloud services"
# Value of "app" in the JSON query tag written by the transformation tool.
TOOL_APP = "dbt"
SPEND_KEYS = ("date", "service", "storage_type", "warehouse_name", "database_name")
USAGE_DECIMAL = "decimal(38,9)"

QUERY_TAG_SCHEMA = T.StructType(
    [
        T.StructField(k, T.StringType())
        for k in (
            "app", "project_name", "node_name", "node_resource_type", "materialized", "node_id",
            "invocation_id",
        )
    ]
)


def daily_usage(usage: DataFrame) -> DataFrame:
    """Distinct metering rows summed per UTC day and spend key, gross and net.

    Exact repeats are removed with a distinct over all columns (hashed on
    every column, so one hot warehouse spreads over many tasks), then the sums
    aggregate partially on the map side before the grouping shuffle.
    """
    is_adj = F.col("usage_type") == F.lit(ADJUSTMENT_USAGE_TYPE)
    grouped = usage.distinct().groupBy(
        F.to_date("start_time").alias("date"), "service", "storage_type", "warehouse_name", "database_name"
    ).agg(
        F.sum(F.when(~is_adj, F.col("usage"))).alias("_gross"),
        F.sum(F.when(is_adj, F.col("usage"))).alias("_adj"),
    )
    gross = F.coalesce(F.col("_gross"), F.lit(0).cast(USAGE_DECIMAL)).cast(USAGE_DECIMAL)
    net = (gross + F.coalesce(F.col("_adj"), F.lit(0).cast(USAGE_DECIMAL))).cast(USAGE_DECIMAL)
    return grouped.select(*SPEND_KEYS, gross.alias("usage"), net.alias("usage_net_cloud_services"))


def rate_sheet(rates: DataFrame) -> DataFrame:
    """One rate row per (date, service); rows equal on those are copies."""
    return rates.dropDuplicates(["rate_date", "service"])


def price_daily_usage(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the day's rate per service and compute gross and net spend."""
    r = bounded_broadcast(
        rate_sheet(rates).select(
            F.col("rate_date").alias("_rate_date"), F.col("service").alias("_rate_service"),
            "usage_rate", "usage_unit", "currency",
        ),
        bound_by=rates,
    )
    j = daily.join(
        r, (F.col("date") == F.col("_rate_date")) & (F.col("service") == F.col("_rate_service")), "left"
    )
    rate = F.col("usage_rate").cast("double")
    return j.select(
        *SPEND_KEYS, "usage", "usage_net_cloud_services",
        (F.col("usage").cast("double") * rate).alias("spend"),
        (F.col("usage_net_cloud_services").cast("double") * rate).alias("spend_net_cloud_services"),
        "usage_rate", "usage_unit", "currency",
    )


def daily_spend(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Usage and spend per day, service, storage type, warehouse and database."""
    return price_daily_usage(daily_usage(usage), rates)


def unpriced_usage(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """(day, service) groups with metered usage but no rate row."""
    per_day = usage.distinct().groupBy(F.to_date("start_time").alias("usage_date"), "service").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.coalesce(F.sum("usage"), F.lit(0).cast(USAGE_DECIMAL)).cast(USAGE_DECIMAL).alias("total_usage"),
    )
    priced = bounded_broadcast(
        rates.select(F.col("rate_date").alias("_d"), F.col("service").alias("_s")).distinct(), bound_by=rates
    )
    return per_day.join(
        priced, (F.col("usage_date") == F.col("_d")) & (F.col("service") == F.col("_s")), "left_anti"
    )


def is_tool_tag(tag: Column) -> Column:
    """True when the parsed tag is an object whose ``app`` is the tool's name."""
    return tag.isNotNull() & (tag["app"] == F.lit(TOOL_APP))


def parse_tool_queries(query_log: DataFrame) -> DataFrame:
    """Distinct tool-issued queries with the parsed tag fields and log columns.

    The tag is filtered before the query-id deduplication, so only tool
    queries are shuffled.  A tag counts only if all of it is one JSON object:
    it is parsed as the sole element of an array, where cut-off objects, text
    after the closing brace and quotes other than JSON's are errors.  The tag is
    exploded from an array of one, which keeps the optimizer from copying the
    parsing into every use of it.
    """
    raw = F.col("query_tag")
    whole = F.when(
        raw.rlike(r"^\s*\{"),
        F.from_json(F.concat(F.lit("["), raw, F.lit("]")), T.ArrayType(QUERY_TAG_SCHEMA), {"allowSingleQuotes": "false"}),
    )
    tag = F.explode(F.transform(F.array(whole), lambda tags: F.when(F.size(tags) == 1, tags[0])))
    parsed = query_log.withColumn("_tag", tag).where(is_tool_tag(F.col("_tag")))
    return parsed.dropDuplicates(["query_id"]).select(
        "query_id",
        F.col("_tag.node_name").alias("dbt_node_name"),
        F.col("_tag.node_resource_type").alias("dbt_node_resource_type"),
        F.col("_tag.materialized").alias("dbt_node_materialized"),
        F.col("_tag.project_name").alias("dbt_project_name"),
        F.col("_tag.invocation_id").alias("invocation_id"),
        "warehouse_id", "warehouse_name", "user_name", "execution_status",
        "start_time", "end_time", "total_elapsed_time", "bytes_scanned", "credits_used_cloud_services",
    )


TOOL_QUERY_COLUMNS = (
    "query_id", "dbt_node_name", "dbt_node_resource_type", "dbt_node_materialized", "dbt_project_name",
    "warehouse_name", "user_name", "start_time", "end_time", "total_elapsed_time", "bytes_scanned",
    "credits_used_cloud_services",
)


def tool_queries(query_log: DataFrame) -> DataFrame:
    return parse_tool_queries(query_log).select(*TOOL_QUERY_COLUMNS)


def table_access(
    access_log: DataFrame, objects_column: str, access_kind: str | None = None
) -> DataFrame:
    """One row per (query, table) among the objects of ``objects_column``
    whose domain is exactly ``Table``; repeats and copies collapse.

    Deduplicating after the explode removes repeats inside an array and
    copies of a whole access row in one shuffle.  With ``access_kind`` the
    kind becomes the first column and part of the row id.
    """
    exploded = access_log.select(
        "query_id", "query_start_time", "user_name", F.explode(objects_column).alias("_o")
    ).where(F.col("_o.object_domain") == F.lit("Table"))
    rows = exploded.select(
        "query_start_time", "user_name", F.col("_o.object_name").alias("full_table_name"), "query_id"
    ).dropDuplicates(["query_id", "full_table_name"])
    if access_kind is None:
        return rows.withColumn("_unique_id", surrogate_key("query_id", "full_table_name"))
    return rows.select(
        F.lit(access_kind).alias("access_kind"), "*",
        surrogate_key(F.lit(access_kind), "query_id", "full_table_name").alias("_unique_id"),
    )


def base_table_access(access_log: DataFrame) -> DataFrame:
    return table_access(access_log, "base_objects_accessed")


def direct_table_access(access_log: DataFrame) -> DataFrame:
    return table_access(access_log, "direct_objects_accessed")


def credit_rates(size_rates: DataFrame) -> DataFrame:
    """Credits per hour, minute and second for each warehouse size and type."""
    cph = F.col("credits_per_hour")
    return size_rates.dropDuplicates(["warehouse_size", "warehouse_type"]).select(
        "warehouse_size", "warehouse_type", cph,
        (cph.cast("double") / F.lit(60.0)).alias("credits_per_minute"),
        (cph.cast("double") / F.lit(3600.0)).alias("credits_per_second"),
    )


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows equal on (warehouse_id, snapshot_at) are copies; keep one."""
    return snapshots.dropDuplicates(["warehouse_id", "snapshot_at"])


def warehouse_type2_history(snapshots: DataFrame) -> DataFrame:
    """Periods of unchanged (name, size) per warehouse, with a current flag."""
    return type2_periods(
        distinct_snapshots(snapshots), ["warehouse_id"], "snapshot_at", ["warehouse_name", "warehouse_size"]
    ).select("warehouse_id", "warehouse_name", "warehouse_size", "valid_from", "valid_to", "is_current")


def warehouse_resize_events(history: DataFrame) -> DataFrame:
    """Size changes between consecutive periods of a warehouse (NULL equal to NULL)."""
    w = Window.partitionBy("warehouse_id").orderBy("valid_from")
    prev = F.lag("warehouse_size").over(w)
    first = F.lag(F.lit(1)).over(w).isNull()
    marked = history.select(
        "warehouse_id", "valid_from", "warehouse_name", "warehouse_size",
        prev.alias("old_size"), first.alias("_first"),
    )
    return marked.where(~F.col("_first") & ~F.col("warehouse_size").eqNullSafe(F.col("old_size"))).select(
        "warehouse_id", F.col("valid_from").alias("changed_at"), "warehouse_name", "old_size",
        F.col("warehouse_size").alias("new_size"),
    )


def price_queries(tool: DataFrame, snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute credits of each tool query at its warehouse's size and type at start.

    The snapshot in force is found with an as-of join on warehouse_id; a
    missing warehouse, snapshot, size or rate leaves ``compute_credits`` NULL.
    """
    snaps = distinct_snapshots(snapshots).select(
        "warehouse_id", "snapshot_at", "warehouse_size", "warehouse_type"
    )
    with_size = asof_join(
        tool, snaps, "warehouse_id", "start_time", "snapshot_at", ["snapshot_at", "warehouse_size", "warehouse_type"]
    )
    cr = bounded_broadcast(
        credit_rates(rates).select(
            F.col("warehouse_size").alias("_size"), F.col("warehouse_type").alias("_type"), "credits_per_hour"
        ),
        bound_by=rates,
    )
    priced = with_size.join(
        cr, (F.col("warehouse_size") == F.col("_size")) & (F.col("warehouse_type") == F.col("_type")), "left"
    )
    credits = (
        F.col("total_elapsed_time").cast("double") / F.lit(3600000.0) * F.col("credits_per_hour").cast("double")
    )
    return priced.withColumn("compute_credits", credits).drop("_size", "_type")


def unpriced_reason(priced: DataFrame) -> DataFrame:
    """Add ``reason``, why a priced query has no compute credits: no
    warehouse, no snapshot at or before its start, no size in that snapshot,
    or no credit rate for the size and type; NULL when it is priced."""
    reason = (
        F.when(F.col("compute_credits").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("warehouse_id").isNull(), F.lit("no warehouse"))
        .when(F.col("snapshot_at").isNull(), F.lit("no snapshot"))
        .when(F.col("warehouse_size").isNull(), F.lit("no size"))
        .otherwise(F.lit("no rate"))
    )
    return priced.withColumn("reason", reason)
