"""Reproducible shuffle of a table into equal shards, in Spark expressions only.

Rows get global numbers 0 to n-1 that depend on their values alone, and a
Feistel permutation of those numbers shuffles them.  The shard and the slot
in it follow from the permuted number by one division, so the place of any
row number can be computed without looking at other rows.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.common import free_name, stored, table

# Steps of cycle walking.  Fewer than isqrt(n) + 1 numbers lie outside 0..n-1
# and a walk meets each at most once, so 64 steps always end it up to n = 4096;
# above, a longer walk has odds below (1/64)**64.
_WALK = 64


def global_row_numbers(df: DataFrame, name: str = "row_number", buckets: int = 4096, run: int = 10_000) -> DataFrame:
    """``df`` with the column ``name`` numbering its rows from 0 without gaps.

    The numbering depends on the rows' values only, never on partitioning or
    task order.  Rows go to ``buckets`` buckets by a hash of all columns, are
    ordered within them, and the buckets' sizes give each one's first number.
    Equal rows are counted before the shuffle and split into runs of at most
    ``run`` rows, so no value can crowd one bucket.  Columns of map type
    cannot be compared and are not allowed.
    """
    columns = df.columns
    copies, part, bucket, first = (free_name([*columns, name], c) for c in ("copies", "part", "bucket", "first"))
    rows = (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(copies))
        .withColumn(part, F.explode(F.sequence(F.lit(0), F.expr(f"int((`{copies}` - 1) div {run})"))))
        .withColumn(copies, F.least(F.col(copies) - F.col(part) * run, F.lit(run)))
        .withColumn(bucket, F.pmod(F.xxhash64(*columns, part), F.lit(buckets)).cast("int"))
    )
    rows = stored(rows, "row-numbers")
    before = F.sum(copies).over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy(bucket).agg(F.sum(copies).alias(copies)).select(bucket, F.coalesce(before, F.lit(0)).alias(first))
    inside = Window.partitionBy(bucket).orderBy(*columns, part).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn(part, F.coalesce(F.sum(copies).over(inside), F.lit(0)))
        .join(F.broadcast(starts), bucket)
        .withColumn(first, F.col(first) + F.col(part))
        .withColumn(name, F.explode(F.sequence(F.col(first), F.col(first) + F.col(copies) - 1)))
        .select(*columns, name)
    )


def feistel_permutation(number: Column, total: int, seed: int, rounds: int = 4) -> Column:
    """The place of ``number`` (0 to ``total``-1) in a shuffle of that range.

    The number is split into a pair over the smallest near-square grid that
    holds the range, and each round shifts one half by a hash of the other,
    which can be undone and so never maps two numbers to one.  Results
    outside the range are permuted again until they fall inside.
    """
    across = isqrt(max(total - 1, 0)) + 1
    down = max(-(-total // across), 1)

    def shift(half: Column, other: Column, step: Column, size: int) -> Column:
        return F.pmod(half + F.pmod(F.xxhash64(other, step, F.lit(seed)), F.lit(size)), F.lit(size))

    def both(pair: Column, step: Column) -> Column:
        high = shift(pair["high"], pair["low"], step, across)
        return F.struct(high.alias("high"), shift(pair["low"], high, -step, down).alias("low"))

    def once(n: Column) -> Column:
        low = F.pmod(n, F.lit(down)).cast("long")
        pair = F.struct(((n - low) / down).cast("long").alias("high"), low.alias("low"))
        return F.aggregate(
            F.array(*[F.lit(i) for i in range(1, rounds + 1)]), pair, both, lambda p: p["high"] * down + p["low"]
        )

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(_WALK)), once(number), lambda n, _: F.when(n < total, n).otherwise(once(n))
    )
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def shuffled_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with the columns ``shard`` (0 to ``shards``-1) and ``slot``.

    Shards differ by at most one row and their slots run from 0 without gaps.
    The same rows, ``shards`` and ``seed`` always give the same places; equal
    rows are interchangeable and take separate places.  NULLs are values like
    any other, and an empty table stays empty.  Existing columns named
    ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    number = free_name(df.columns, "row_number")
    rows = stored(global_row_numbers(df, number), "numbered-rows")
    total = rows.count()
    place = free_name(df.columns, "place")
    return (
        rows.withColumn(place, feistel_permutation(F.col(number), total, seed))
        .withColumn("shard", F.pmod(F.col(place), F.lit(shards)).cast("int"))
        .withColumn("slot", F.expr(f"`{place}` div {shards}"))
        .drop(number, place)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards of equally many rows."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    return shuffled_shards(docs, 24, seed=42).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
