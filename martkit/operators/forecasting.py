"""Forecasts of daily counts, fitted per series in Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_counts(events: DataFrame, series: str, day: str, id: str) -> DataFrame:
    """Distinct ids ``n`` per ``series`` and ``day``; days without any have no row."""
    found = events.select(F.col(series).alias("series"), F.col(day).alias("day"), id).distinct()
    return found.groupBy("series", "day").agg(F.count("*").alias("n"))


def weekday_model(
    counts: DataFrame, last: dt.date, weeks: int = 52, level_weeks: int = 26, prior: float = 8.0
) -> DataFrame:
    """The count ``expected`` on each ``weekday`` (0 is Monday) per ``series``.

    Learns from the ``weeks`` up to ``last``, but not from before a series began.  The
    level is the daily mean of the latest ``level_weeks``.  Each weekday has a factor, its
    mean against that of all days, drawn towards 1 as if it had been average for ``prior``
    more weeks.  Series that begin after ``last`` are left out.
    """
    day = F.lit(last)
    known = counts.where(F.col("day") <= day)
    began = known.groupBy("series").agg(F.greatest(F.min("day"), F.date_sub(day, 7 * weeks - 1)).alias("first"))
    every = began.select("series", F.explode(F.sequence("first", day)).alias("day"))
    filled = every.join(known, ["series", "day"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    recent = F.when(F.col("day") > F.date_sub(day, 7 * level_weeks), F.col("n"))
    levels = filled.groupBy("series").agg(F.avg("n").alias("mean"), F.avg(recent).alias("level"))
    weekdays = filled.groupBy("series", F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n"), F.count("*").alias("days"))
    seven = levels.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    n, days = (F.coalesce(c, F.lit(0)) for c in ("n", "days"))
    factor = F.try_divide(n + prior * F.col("mean"), (days + prior) * F.col("mean"))
    return seven.join(weekdays, ["series", "weekday"], "left").select(
        "series", "weekday", (F.col("level") * F.coalesce(factor, F.lit(1.0))).alias("expected")
    )


def forecast_with_backtest(counts: DataFrame, days: int = 28) -> DataFrame:
    """The ``days`` after the last one known, and the latest known ones as if unknown.

    Returns ``series``, ``day``, ``kind`` (``backtest`` or ``forecast``), ``actual`` (0 on
    days without a count, NULL in the future) and ``expected``, which is learned only
    from days before the first of its kind.  A series with no such day expects 0.
    """
    last = counts.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    series = counts.select("series").distinct()
    parts = []
    for kind, known in (("backtest", last - dt.timedelta(days)), ("forecast", last)):
        after = F.explode(F.sequence(F.date_add(F.lit(known), 1), F.date_add(F.lit(known), days)))
        ahead = series.select("series", after.alias("day")).withColumn("weekday", F.weekday("day"))
        model = weekday_model(counts, known)
        parts.append(ahead.join(model, ["series", "weekday"], "left").withColumn("kind", F.lit(kind)))
    actual = F.when(F.col("kind") == "backtest", F.coalesce("n", F.lit(0)))
    return parts[0].union(parts[1]).join(counts, ["series", "day"], "left").select(
        "series", "day", "kind", actual.alias("actual"), F.coalesce("expected", F.lit(0.0)).alias("expected")
    )
