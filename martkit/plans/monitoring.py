"""Usage and cost monitoring jobs over the warehouse logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import days_between, month_start, time_grain, week_start
from martkit.functions.statements import statement_pattern
from martkit.operators import metering
from martkit.operators import monitoring as mon
from martkit.operators.anomalies import unusual_days
from martkit.operators.arrivals import late_rows, with_file_position
from martkit.schemas import WAREHOUSE_USAGE
from martkit.settings import bounded_broadcast
from martkit.sources import SourceSet
from martkit.sources.readers import conform


class UsageModels:
    """Monitoring models over one source location, each built once."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.sources = SourceSet(spark, source_dir)
        self._daily_spend = None
        self._tool = None

    @property
    def daily_spend(self) -> DataFrame:
        if self._daily_spend is None:
            self._daily_spend = mon.daily_spend(self.sources["warehouse_usage"], self.sources["usage_rates"])
        return self._daily_spend

    @property
    def parsed_tool_queries(self) -> DataFrame:
        if self._tool is None:
            self._tool = mon.parse_tool_queries(self.sources["query_log"])
        return self._tool

    @property
    def tool_queries(self) -> DataFrame:
        return self.parsed_tool_queries.select(*mon.TOOL_QUERY_COLUMNS)

    @property
    def base_table_access(self) -> DataFrame:
        return mon.base_table_access(self.sources["access_log"])

    @property
    def direct_table_access(self) -> DataFrame:
        return mon.direct_table_access(self.sources["access_log"])

    @property
    def credit_rates(self) -> DataFrame:
        return mon.credit_rates(self.sources["warehouse_size_rates"])

    @property
    def warehouse_type2_history(self) -> DataFrame:
        return mon.warehouse_type2_history(self.sources["warehouse_snapshots"])


def daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsageModels(spark, source_dir).daily_spend


def unpriced_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceSet(spark, source_dir)
    return mon.unpriced_usage(s["warehouse_usage"], s["usage_rates"])


def tool_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsageModels(spark, source_dir).tool_queries


def base_table_access(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsageModels(spark, source_dir).base_table_access


def direct_table_access(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsageModels(spark, source_dir).direct_table_access


def credit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsageModels(spark, source_dir).credit_rates


def warehouse_type2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsageModels(spark, source_dir).warehouse_type2_history


def warehouse_resize_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.warehouse_resize_events(UsageModels(spark, source_dir).warehouse_type2_history)


def query_cost_by_node(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute credits and cloud-service credits per tool node and day."""
    m = UsageModels(spark, source_dir)
    priced = mon.price_queries(
        m.parsed_tool_queries, m.sources["warehouse_snapshots"], m.sources["warehouse_size_rates"]
    )
    return priced.groupBy("dbt_node_name", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("total_elapsed_time").alias("total_elapsed_time"),
        F.sum("compute_credits").alias("compute_credits"),
        F.count(F.when(F.col("compute_credits").isNull(), 1)).alias("unpriced_queries"),
        F.sum("credits_used_cloud_services").cast("decimal(38,9)").alias("cloud_services_credits"),
    )


def slowest_build_nodes(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` tool nodes by mean elapsed time (ties by name).

    The per-node aggregate is reduced with a distributed ordered take, so
    only ``top`` rows reach the final ranking.
    """
    per_node = (
        UsageModels(spark, source_dir).tool_queries.where(F.col("dbt_node_name").isNotNull())
        .groupBy("dbt_node_name")
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.avg("total_elapsed_time").alias("avg_elapsed_time"),
            F.max("total_elapsed_time").alias("max_elapsed_time"),
        )
    )
    order = [F.col("avg_elapsed_time").desc(), F.col("dbt_node_name").asc()]
    best = per_node.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "dbt_node_name", "queries", "avg_elapsed_time", "max_elapsed_time",
    )


def most_accessed_tables(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Per month, the ``top`` base tables read by the most distinct queries."""
    per_table = UsageModels(spark, source_dir).base_table_access.groupBy(
        month_start("query_start_time").alias("month"), "full_table_name"
    ).agg(
        F.count_distinct("query_id").alias("queries"),
        F.count_distinct("user_name").alias("users"),
    )
    w = Window.partitionBy("month").orderBy(F.col("queries").desc(), F.col("full_table_name").asc())
    ranked = per_table.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "full_table_name", "queries", "users")


def weekly_spend_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    d = UsageModels(spark, source_dir).daily_spend.where(F.col("warehouse_name").isNotNull())
    return d.groupBy(week_start("date").alias("week_start"), "warehouse_name").agg(
        F.sum("usage").cast("decimal(38,9)").alias("usage"),
        F.sum("usage_net_cloud_services").cast("decimal(38,9)").alias("usage_net_cloud_services"),
        F.sum("spend").alias("spend"),
        F.sum("spend_net_cloud_services").alias("spend_net_cloud_services"),
        F.count(F.when(F.col("usage_rate").isNull(), 1)).alias("unpriced_rows"),
    )


def build_invocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per run of the transformation tool."""
    t = UsageModels(spark, source_dir).parsed_tool_queries.where(F.col("invocation_id").isNotNull())
    return t.groupBy("invocation_id").agg(
        F.min("dbt_project_name").alias("project_name"),
        F.count_distinct("query_id").alias("queries"),
        F.count_distinct("dbt_node_name").alias("nodes"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.sum("total_elapsed_time").alias("total_elapsed_time"),
        F.count(F.when(F.col("execution_status") == F.lit("FAIL"), 1)).alias("failed_queries"),
    )


def user_table_access(spark: SparkSession, source_dir: str) -> DataFrame:
    d = UsageModels(spark, source_dir).direct_table_access
    return d.groupBy("user_name", "full_table_name").agg(
        F.count_distinct("query_id").alias("queries"),
        F.min("query_start_time").alias("first_access"),
        F.max("query_start_time").alias("last_access"),
    )


TIMESTAMP_REPORT_GRAINS = ("MINUTE", "HOUR", "DAY", "WEEK", "MONTH")


def tool_queries_by_time_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tool query counts and totals at every timestamp grain, in one pass.

    Each query fans out to one (grain, period) row per grain inside the scan
    task, so the input is read once and the partial aggregates shuffle.
    """
    t = UsageModels(spark, source_dir).tool_queries
    periods = F.explode(
        F.array(
            *[
                F.struct(F.lit(g).alias("grain"), time_grain("start_time", g, "timestamp").alias("period_start"))
                for g in TIMESTAMP_REPORT_GRAINS
            ]
        )
    ).alias("_p")
    return (
        t.select(periods, "total_elapsed_time", "bytes_scanned")
        .groupBy(F.col("_p.grain").alias("grain"), F.col("_p.period_start").alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.sum("total_elapsed_time").alias("total_elapsed_time"),
            F.sum("bytes_scanned").alias("bytes_scanned"),
        )
    )


def unpriced_queries_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tool queries whose compute credits cannot be estimated, per warehouse
    and reason, with their elapsed time, so missing snapshots or rates can be
    fixed where they cost the most."""
    m = UsageModels(spark, source_dir)
    priced = mon.price_queries(
        m.parsed_tool_queries, m.sources["warehouse_snapshots"], m.sources["warehouse_size_rates"]
    )
    return (
        mon.unpriced_reason(priced)
        .where(F.col("reason").isNotNull())
        .groupBy("warehouse_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.sum("total_elapsed_time").alias("total_elapsed_time"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def late_usage_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metering rows that arrive, in file order, after a row with a later
    start time, per service and month of the late row: how many and how many
    days late at most.  This sizes the rework window of the daily spend
    refresh."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/warehouse_usage.parquet")
    conform(raw, WAREHOUSE_USAGE, "warehouse_usage")
    late = late_rows(with_file_position(raw).select("service", "start_time", "_file", "_row"), "start_time")
    lateness = days_between("start_time", "latest_before")
    return late.groupBy("service", month_start("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(lateness).alias("max_days_late"),
    )


def spend_by_database_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross and net usage and spend per database (NULL for usage
    not tied to one), with the daily rows that lacked a rate."""
    d = UsageModels(spark, source_dir).daily_spend
    return d.groupBy(month_start("date").alias("month"), "database_name").agg(
        F.sum("usage").cast("decimal(38,9)").alias("usage"),
        F.sum("usage_net_cloud_services").cast("decimal(38,9)").alias("usage_net_cloud_services"),
        F.sum("spend").alias("spend"),
        F.sum("spend_net_cloud_services").alias("spend_net_cloud_services"),
        F.count(F.when(F.col("usage_rate").isNull(), 1)).alias("unpriced_rows"),
    )


def node_cost_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly compute credits per transformation node, with the previous
    calendar week's credits and the change, to spot nodes whose cost grows.

    The previous week is the Monday seven days earlier; a node without
    queries that week has NULL previous credits.
    """
    m = UsageModels(spark, source_dir)
    priced = mon.price_queries(
        m.parsed_tool_queries, m.sources["warehouse_snapshots"], m.sources["warehouse_size_rates"]
    )
    weekly = priced.groupBy("dbt_node_name", week_start("start_time").alias("week_start")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("compute_credits").alias("compute_credits"),
    )
    w = Window.partitionBy("dbt_node_name").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_credits = F.when(prev_week == F.date_sub("week_start", 7), F.lag("compute_credits").over(w))
    return weekly.select(
        "dbt_node_name", "week_start", "queries", "compute_credits",
        prev_credits.alias("previous_week_credits"),
    ).withColumn("change", F.col("compute_credits") - F.col("previous_week_credits"))


def failed_query_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute credits and elapsed time of failed tool queries per node and
    week: the price of retries."""
    m = UsageModels(spark, source_dir)
    priced = mon.price_queries(
        m.parsed_tool_queries.where(F.col("execution_status") == F.lit("FAIL")),
        m.sources["warehouse_snapshots"],
        m.sources["warehouse_size_rates"],
    )
    return priced.groupBy("dbt_node_name", week_start("start_time").alias("week_start")).agg(
        F.count(F.lit(1)).alias("failed_queries"),
        F.sum("total_elapsed_time").alias("total_elapsed_time"),
        F.sum("compute_credits").alias("compute_credits"),
        F.count(F.when(F.col("compute_credits").isNull(), 1)).alias("unpriced_queries"),
    )


def warehouse_idle_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metered warehouse periods in which no query ran, priced at the day's
    rate, to find warehouses that should suspend sooner.
    """
    s = UsageModels(spark, source_dir).sources
    periods = metering.metered_periods(s["warehouse_usage"])
    busy = metering.time_in_periods(s["query_log"], periods).select(*metering.PERIOD).distinct()
    rates = mon.rate_sheet(s["usage_rates"]).where(F.col("service") == metering.SERVICE)
    return (
        periods.join(busy, [*metering.PERIOD], "left_anti")
        .join(rates.select("rate_date", "usage_rate", "currency"), F.to_date("start_time") == F.col("rate_date"), "left")
        .select(
            *metering.PERIOD, "warehouse_name", "usage", "usage_rate", "currency",
            (F.col("usage").cast("double") * F.col("usage_rate").cast("double")).alias("spend"),
        )
    )


def cost_per_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each query cost: the metered credits of its warehouse's periods, shared
    among the queries that ran in them, and their price at the days' rates.

    A query that ran in no metered period has no cost, and one with a part of its
    credits on a day without a rate has no spend.
    """
    s = UsageModels(spark, source_dir).sources
    queries = s["query_log"].select("query_id", "warehouse_id", "user_name", "start_time", "end_time")
    queries = queries.dropDuplicates(["query_id"])
    rates = mon.rate_sheet(s["usage_rates"]).where(F.col("service") == metering.SERVICE).select("rate_date", "usage_rate")
    shares = metering.credits_per_query(queries, metering.metered_periods(s["warehouse_usage"])).join(
        bounded_broadcast(rates, bound_by=s["usage_rates"]), F.to_date("start_time") == F.col("rate_date"), "left"
    )
    costs = shares.groupBy("query_id").agg(
        F.sum("credits").alias("compute_credits"),
        F.when(F.count("usage_rate") == F.count("*"), F.sum(F.col("credits") * F.col("usage_rate").cast("double"))).alias("spend"),
    )
    return queries.join(costs, "query_id", "left").drop("end_time")


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries per warehouse and clock hour, the most that ran at once and the time in
    which any ran, to choose a warehouse's size and number of clusters.
    """
    return metering.load_by_hour(SourceSet(spark, source_dir)["query_log"].dropDuplicates(["query_id"]))


def spend_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a service or warehouse cost far more than in the four weeks
    before, to catch runaway jobs early.
    """
    series = ["service", "warehouse_name"]
    costs = (
        daily_spend(spark, source_dir)
        .where("spend IS NOT NULL")
        .groupBy("date", *series)
        .agg(F.sum("spend").cast("double").alias("cost"))
    )
    return unusual_days(costs, series, "date", "cost").select(
        "date", *series, "cost", "compared_days", F.col("usual").alias("usual_cost"), "alert_above"
    )


def query_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statements that run again and again with only their values changed, with the
    time they take in total, to find what to rewrite or to store.
    """
    queries = SourceSet(spark, source_dir)["query_log"].dropDuplicates(["query_id"])
    return (
        queries.withColumn("pattern", statement_pattern(F.col("query_text")))
        .groupBy("pattern")
        .agg(
            F.count("*").alias("queries"),
            F.countDistinct("user_name").alias("users"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.sum("total_elapsed_time").alias("total_elapsed_time"),
            F.sum("bytes_scanned").alias("bytes_scanned"),
        )
    )
