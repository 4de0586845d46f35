"""Values far above what the days before them lead one to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """The median of an array, the mean of the middle two for an even number."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(
    daily: DataFrame, series: list[str], day: str, value: str, days: int = 28, least_days: int = 14, width: float = 5.0
) -> DataFrame:
    """Rows of ``daily`` whose ``value`` is far above those of the ``days`` calendar days before.

    ``daily`` has one row per series and day.  The usual value is the median of the
    earlier days and the spread the median distance from it, so single earlier peaks
    hardly count.  Adds ``compared_days``, ``usual`` and ``alert_above`` (``width``
    spreads above the usual value).  Days with fewer than ``least_days`` to compare
    with are left out.
    """
    number = F.datediff(F.col(day), F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy(*series).orderBy(number).rangeBetween(-days, -1)
    return (
        daily.withColumn("_before", F.collect_list(value).over(before))
        .withColumn("compared_days", F.size("_before").cast("long"))
        .where(F.col("compared_days") >= least_days)
        .withColumn("usual", _median(F.col("_before")))
        .withColumn("_spread", _median(F.transform("_before", lambda v: F.abs(v - F.col("usual")))))
        .withColumn("alert_above", F.col("usual") + width * F.col("_spread"))
        .where(F.col(value) - F.col("alert_above") > 0.000001)
        .drop("_before", "_spread")
    )
