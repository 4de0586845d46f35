"""Helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.settings import new_run_folder

#: A word is a run of characters other than the space and ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs a re-read of shared files
    and several readers do not compute ``df`` again.  The shuffle files behind
    the written table are released at once.
    """
    spark, path = df.sparkSession, new_run_folder(df.sparkSession, purpose)
    before = spark.conf.get(_RELEASE, "false")
    spark.conf.set(_RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, buckets: int, purpose: str) -> DataFrame:
    """``df`` written once, like :func:`stored`, as a table divided into buckets by ``key``.

    Joins on ``key`` then shuffle only the other side, so wide rows stay where they are.
    """
    spark, path = df.sparkSession, new_run_folder(df.sparkSession, purpose)
    name = path.rpartition("/")[2].replace("-", "_")
    df.write.option("path", path).bucketBy(buckets, key).saveAsTable(name, format="parquet")
    return spark.table(name)


def numbered(df: DataFrame, row: str) -> DataFrame:
    """``df`` with a number for each row in column ``row``, stored.

    Row numbers depend on how the files are split, and so on the cores present at
    that moment.  Only stored ones name the same rows each time they are read.
    """
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")


def small_batches(batches: Iterator[pa.RecordBatch], text: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut after every ``size`` bytes or so of the
    string column number ``text``, but never within a row.

    Spark cuts batches by rows alone, so the Python objects of a whole batch of
    long texts can take many times the memory that a task needs at once.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
        cuts = 1 + np.flatnonzero(np.diff(ends // size))
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy an expression into every place that uses it, also
    into a lambda that runs per array element; a lambda's own variable is
    never copied.
    """
    return F.transform(F.array(value), body)[0]


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name = "_" + name
    return name
