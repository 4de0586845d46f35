"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
number of epochs.  A document's virtual finish time is the number of its queue's
words up to its end, divided by the source's target.  Sorting all documents by
that time mixes the sources in proportion to their targets at every point, and
the words served when time 1 is reached are the budget.  The one document of each
source that is being served then is cut there, so every source gets its target.

Running sums are taken in slices: a source or a stretch of time is divided into
about as many slices as each slice has rows, so no source meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.common import WORD, stored, table
from martkit.settings import bounded_broadcast


def source_targets(sources: DataFrame, share: float, epochs: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with a ``target``.

    ``share`` times the size of all sources is divided by weight.  No target
    exceeds ``epochs`` times its source's size; what is above goes to the others by
    weight, until none is above.  Sources fill up in the order of size to weight,
    so for each one it is enough to see what those before it leave to it.
    """
    limit = F.col("source_size") * F.lit(float(epochs))
    order = Window.orderBy((limit / F.col("weight")).alias("fills_at"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    left = budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    # Once a source doesn't fill up, all later ones get the same level.
    level = left / F.sum("weight").over(onwards)
    filled = sources.withColumn("level", F.when(level * F.col("weight") < limit, level))
    common = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("target", F.coalesce(common * F.col("weight"), limit)).drop("level")


def _running(df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, str]) -> DataFrame:
    """``df`` with the sums of columns over all rows before each row of its ``keys``.

    ``order`` must agree with the order of column ``slice``.
    """
    inside = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys, "slice").agg(*[F.sum(c).alias(f"{name}_start") for name, c in sums.items()])
    starts = starts.withColumns({f"{name}_start": F.coalesce(F.sum(f"{name}_start").over(earlier), F.lit(0)) for name in sums})
    starts = starts.withColumnsRenamed({k: f"{k}_of_start" for k in [*keys, "slice"]})
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of_start")) for k in [*keys, "slice"]]
    rows = df.withColumns({name: F.coalesce(F.sum(c).over(inside), F.lit(0)) for name, c in sums.items()})
    rows = rows.join(bounded_broadcast(starts), same)
    return rows.withColumns({name: F.col(name) + F.col(f"{name}_start") for name in sums}).select(*df.columns, *sums)


def mix_sources(
    docs: DataFrame, weights: Sequence[int], share: float = 1.0, epochs: int = 2, seed: int = 0
) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``size``), one row per document.

    Sources in the order of their names' code points, NULL last, weigh ``weights``,
    which repeat.  ``share`` is the size of the mix by that of all documents.  Added
    columns: ``source_size``, ``target``, ``taken`` (the words that the mix takes of
    the document, repeats counted) and ``position`` (the words of the mix before the
    document's first appearance, NULL if it doesn't appear).

    The order depends on ids, sizes and ``seed`` alone.  Equal rows are documents of
    their own.  Documents without a size or of size 0 are taken with 0 words; an
    empty table gives an empty mix.  Other columns are dropped.
    """
    if not 0 <= share <= epochs:
        raise ValueError(f"{epochs} epochs can't fill a share of {share}")
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank - 1, F.lit(len(weights))).cast("int") + 1)
    totals = stored(source_targets(totals.withColumn("weight", weight), share, epochs), "source-targets")
    found = totals.withColumnRenamed("source", "of_source")

    # The draw is even over 0 to 1, and so are the rows of its slices.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) / F.lit(float(1 << 53))
    queued = (
        docs.join(bounded_broadcast(found), F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("draw", draw)
        .withColumn("slice", F.floor(F.col("draw") * F.ceil(F.sqrt("n"))))
        .withColumn("one", F.lit(1))
    )
    order = [F.col("draw"), F.col("doc_id"), F.col("size")]
    queued = _running(queued, ["source"], order, {"ahead": "size", "place": "one"})

    # A document is served once an epoch; what would be served after time 1 is not taken.
    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    served = queued.withColumn("epoch", epoch).withColumn("ahead", F.col("ahead") + F.col("epoch") * F.col("source_size"))
    served = served.withColumns(
        {
            "finish": F.try_divide(F.col("ahead") + F.col("size"), F.col("target")),
            "taken": F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - F.col("ahead"))),
        }
    )
    per_document = ["doc_id", "source", "size", "source_size", "target"]
    taken = stored(served.select(*per_document, "place", "finish", "taken"), "queued-documents")
    rows = taken.agg(F.count("*")).first()[0]
    timed = taken.where("taken > 0").withColumn("slice", F.floor(F.least("finish", F.lit(1.0)) * int(rows**0.5)))
    timed = _running(timed, [], [F.col("finish"), F.col("source"), F.col("place")], {"position": "taken"})
    timed = timed.unionByName(taken.where("taken = 0").withColumns({"slice": F.lit(0), "position": F.lit(None).cast("long")}))
    return timed.groupBy(*per_document, "place").agg(F.sum("taken").alias("taken"), F.min("position").alias("position")).drop("place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to 1.5 times their words, sources weighing 5, 2 and 1 in turn."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = table(spark, folder, "documents").select("doc_id", "source", size.alias("size"))
    return mix_sources(stored(docs, "document-sizes"), [5, 2, 1], share=1.5, epochs=2, seed=13)
