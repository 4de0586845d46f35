"""Metered warehouse periods and the queries that ran in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERVICE = "WAREHOUSE_METERING"
PERIOD = ("warehouse_id", "start_time", "end_time")


def metered_periods(usage: DataFrame) -> DataFrame:
    """Compute credits (``usage``) and name of each metered period of a warehouse.

    Exact repeats of a metering row count once; a period without usage has 0 credits."""
    metered = usage.where(
        (F.col("service") == SERVICE) & (F.col("usage_type") == "compute") & F.col("warehouse_id").isNotNull()
    )
    return metered.distinct().groupBy(*PERIOD).agg(
        F.min("warehouse_name").alias("warehouse_name"),
        F.coalesce(F.sum("usage"), F.lit(0)).cast("decimal(38,9)").alias("usage"),
    )


def _by_hour(df: DataFrame) -> DataFrame:
    """A row for each clock hour that a row's time touches."""
    hour = lambda column: f"timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})"
    hours = F.sequence(F.expr(hour("start_time")), F.expr(hour("end_time")))
    return df.where("start_time < end_time").withColumn("hour", F.explode(hours))


def time_in_periods(queries: DataFrame, periods: DataFrame) -> DataFrame:
    """Each query and period of its warehouse with the ``shared`` microseconds, above 0.

    They meet by warehouse and clock hour, so a warehouse with most of the queries is
    spread over its hours.  Of the hours that both touch, the one in which the shared
    time begins counts.  Returns ``query_id``, the period's columns and ``shared``.
    """
    periods = _by_hour(periods.select(*PERIOD))
    queries = _by_hour(queries.select("query_id", *PERIOD)).toDF("query_id", "ran_on", "ran_from", "ran_to", "hour")
    begin, end = F.greatest("start_time", "ran_from"), F.least("end_time", "ran_to")
    first = F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), begin)
    return (
        queries.join(periods, (F.col("ran_on") == F.col("warehouse_id")) & (periods["hour"] == queries["hour"]))
        .where((begin < end) & (first == queries["hour"]))
        .select("query_id", *PERIOD, F.timestamp_diff("MICROSECOND", begin, end).alias("shared"))
    )


def credits_per_query(queries: DataFrame, periods: DataFrame) -> DataFrame:
    """Every period's credits shared among the queries that ran in it, by their time.

    Returns ``query_id``, the period's columns and ``credits``.  The shares of a period
    add up to its credits; periods in which nothing ran are left out.  Their time is
    added up before the shuffle, so a period with very many queries is no bottleneck.
    """
    times = time_in_periods(queries, periods)
    totals = times.groupBy(*PERIOD).agg(F.sum("shared").alias("total")).join(periods.select(*PERIOD, "usage"), [*PERIOD])
    share = F.col("shared").cast("double") / F.col("total").cast("double")
    return times.join(totals, [*PERIOD]).select(
        "query_id", *PERIOD, (F.col("usage").cast("double") * share).alias("credits")
    )


def load_by_hour(queries: DataFrame) -> DataFrame:
    """How many queries each warehouse ran in each clock hour, and how many at once.

    ``queries`` has one row per query.  Those without a warehouse or of no length are
    left out.  Starts and ends are added up by moment, so a query that starts as
    another ends does not run beside it.  A warehouse with most of the queries is
    spread over its hours.
    """
    hour = F.expr("timestampadd(HOUR, CAST(hour AS INT), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    parts = (
        _by_hour(queries.where("warehouse_id IS NOT NULL").select(*PERIOD))
        .withColumn("hour", hour)
        .withColumn("begin", F.greatest("start_time", "hour"))
        .withColumn("end", F.least("end_time", F.expr("hour + INTERVAL 1 HOUR")))
        .where("begin < end")
    )
    changes = F.array(
        F.struct(F.col("begin").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    moments = (
        parts.select("warehouse_id", "hour", F.inline(changes))
        .groupBy("warehouse_id", "hour", "moment")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    )
    in_order = Window.partitionBy("warehouse_id", "hour").orderBy("moment")
    return (
        moments.withColumn("running", F.sum("change").over(in_order))
        .withColumn("until", F.lead("moment").over(in_order))
        .groupBy("warehouse_id", "hour")
        .agg(
            F.sum("started").alias("queries"),
            F.max("running").alias("peak_queries"),
            (F.sum(F.when(F.col("running") > 0, F.timestamp_diff("MICROSECOND", F.col("moment"), F.col("until")))) / 1e6).alias("busy_seconds"),
        )
    )
