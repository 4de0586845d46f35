"""Arrival order of source rows.

A row "arrives late" when some row before it in the source's file order
carries a later event time.  File order is read from Parquet's row index;
the running maximum of the event time over all earlier rows is computed in
two distributed steps: a maximum per block of rows and a prefix over the
(few) block maxima, then a running maximum inside each block.  No step puts
the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: a source Parquet row's file and index in it."""
    return df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def late_rows(positioned: DataFrame, time_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows whose ``time_col`` is earlier than that of some earlier row.

    ``positioned`` carries ``_file`` and ``_row`` (see :func:`with_file_position`);
    files are read in path order.  Adds ``latest_before``, the latest time of
    all earlier rows.
    """
    blocked = positioned.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    block_max = blocked.groupBy("_file", "_block").agg(F.max(time_col).alias("_bmax"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("_file", "_block", F.max("_bmax").over(order).alias("_before_block"))
    inner = (
        Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = blocked.join(carried, ["_file", "_block"]).withColumn("_in_block", F.max(time_col).over(inner))
    latest = F.greatest(F.col("_before_block"), F.col("_in_block"))
    return (
        joined.withColumn("latest_before", latest)
        .where(F.col(time_col) < F.col("latest_before"))
        .drop("_block", "_before_block", "_in_block")
    )
