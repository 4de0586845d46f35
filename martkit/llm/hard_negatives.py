"""Hard negatives for contrastive training, found exactly in blocks of vectors.

A hard negative of an anchor and one of its positives has another label than the
anchor and a score, the inner product with the anchor, within a window set by the
positive's score.

The candidates are laid out along a Hilbert curve, so that near vectors come to lie
in one block, and stored as Parquet with the smallest and largest value of each block
in each dimension (its zone).  By interval arithmetic a zone bounds the scores that
an anchor can have in its block.  Each anchor reads only blocks whose bounds meet one
of its windows, and no other block can hold a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import stored

#: Blocks of a part, and parts whose anchors are searched for together.
BLOCKS, TOGETHER = 4, 16

_LIST = pa.list_(pa.float64())


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer ``points`` (rows of up to 63/``bits`` coordinates, each below
    2**``bits``) on the Hilbert curve that fills their cube."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of the cubes within cubes
        low = bit - 1
        for i in range(n):
            inverted = (x[i] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        turned ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turned
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b) & 1
    return key


def _matrix(column: pa.ChunkedArray | pa.Array, fill: float = 0.0) -> np.ndarray:
    """Lists as the rows of a matrix, shorter ones filled up."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(sizes), max(sizes, default=0)), fill)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _as_wide(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(m.shape[1] for m in matrices)
    return [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]


def along_curve(rows: DataFrame, part_rows: int = 1 << 14, parts: int = 1 << 12, dims: int = 12, bits: int = 5) -> DataFrame:
    """``rows`` (``id``, ``label``, ``vector``) ordered along a Hilbert curve and stored,
    with a number for each ``row`` and those of its ``part`` and ``block``.

    The curve runs through the first ``dims`` dimensions, whose common range it divides
    into 2**``bits`` steps.  Equal vectors follow by id, so many copies fill several
    blocks.  A part has about ``part_rows`` rows, or more where that made more than
    ``parts`` parts, so that the blocks' zones have a bounded size.
    """
    n, low, high = rows.select(F.count("*"), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, step = low or 0.0, max(((high or 0.0) - (low or 0.0)) / (1 << bits), 1e-9)
    part_rows = max(part_rows, -(-n // parts))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column(2))[:, :dims] - low) / step).clip(0, (1 << bits) - 1)
            key = hilbert_key(cells.astype(np.int64), bits) if cells.size else np.zeros(len(cells), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], names=["id", "label", "vector", "key"])

    placed = (
        rows.select("id", "label", "vector")
        .mapInArrow(keys, "id long, label long, vector array<double>, key long")
        .repartitionByRange(max(1, -(-n // part_rows)), "key", "id")
        .sortWithinPartitions("key", "id")
        .withColumn("row", F.monotonically_increasing_id())  # counts on from the partition's number times 2**33
        .withColumn("part", F.shiftright("row", 33))
    )
    block = F.expr(f"shiftleft(part, 20) + (row - shiftleft(part, 33)) div {max(1, part_rows // BLOCKS)}")
    return stored(placed.withColumn("block", block).drop("key"), "curve-blocks")


def block_zones(candidates: DataFrame) -> pa.Table:
    """The smallest and largest value in each dimension of every ``block``.

    They are few: ``along_curve`` bounds the number of blocks, whatever the rows."""

    def zone(rows: pa.Table) -> pa.Table:
        vectors = _matrix(rows["vector"])
        ends = [pa.array([m.tolist()], _LIST) for m in (vectors.min(0), vectors.max(0))]
        return pa.table([rows["part"][:1], rows["block"][:1], *ends], names=["part", "block", "low", "high"])

    found = candidates.select("part", "block", "vector").groupBy("block")
    return found.applyInArrow(zone, "part long, block long, low array<double>, high array<double>").toArrow()


def needed_blocks(anchors: DataFrame, zones: pa.Table) -> DataFrame:
    """The blocks that may hold a score within a window of some anchor of a ``group``.

    The score in a block is largest if every dimension has the end of the block's range
    that suits the anchor's sign there, and smallest with the other ends.
    """

    def choose(anchors: pa.Table) -> pa.Table:
        vectors, low, high = _as_wide(*map(_matrix, (anchors["vector"], zones["low"], zones["high"])))
        up, down = vectors.clip(0), vectors.clip(None, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        windows = _matrix(anchors["windows"], np.nan)
        meets = np.zeros(len(low), bool)
        for lowest, highest in zip(windows.T[::2], windows.T[1::2]):
            meets |= ((most >= lowest[:, None]) & (least <= highest[:, None])).any(0)
        chosen = zones.select(["part", "block"]).filter(pa.array(meets))
        return chosen.add_column(0, "group", pa.repeat(anchors["group"][0], len(chosen)))

    found = anchors.groupBy("group").applyInArrow(choose, "group long, part long, block long")
    return stored(found, "needed-blocks")


def best_in_windows(anchors: DataFrame, candidates: DataFrame, needed: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for every window of the anchors among their needed blocks.

    Rows have the anchor's label or, without ``same_label``, another one, and never its
    id.  Higher scores come first, then smaller ids.  Returns ``row`` (the anchor's),
    ``window`` (its number), ``rank`` (from 1), ``other_id`` and ``score``.
    """

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            vectors, others = _as_wide(_matrix(anchors["vector"]), _matrix(rows["vector"]))
            windows = _matrix(anchors["windows"], np.nan)
            about = list(zip(anchors["row"].to_pylist(), anchors["id"].to_pylist(), anchors["label"].to_pylist()))
            for first in range(0, len(about), 64):
                for i, scores in enumerate(vectors[first : first + 64] @ others.T, first):
                    row, id_, label = about[i]
                    fits = np.flatnonzero(((labels == label) == same_label) & (ids != id_))
                    scores = scores[fits]
                    for w in range(windows.shape[1] // 2):
                        at = np.flatnonzero((scores >= windows[i, 2 * w]) & (scores <= windows[i, 2 * w + 1]))
                        if len(at) > k:  # rows of a score equal to the last one compete by id
                            at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
                        at = at[np.argsort(-scores[at], kind="stable")[:k]]
                        found.append((np.full(len(at), row), np.full(len(at), w), ids[fits[at]], scores[at]))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * 4
        names = ["row", "window", "other_id", "score"]
        return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(names, columns)})

    here = anchors.select("group", "row", "id", "label", "vector", "windows")
    here = here.join(needed.select("group", "part").distinct(), "group")
    there = candidates.select("id", "label", "vector", "block").join(needed, "block").drop("block")
    there = there.toDF(*there.columns)  # new columns, as both sides may come from one table
    both = here.groupBy("group", "part").cogroup(there.groupBy("group", "part"))
    found = both.applyInArrow(search, "row long, window long, other_id long, score long")
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The best hard negatives of every anchor and each of its positives.

    ``rows`` have ``id``, ``label`` and ``vector``, whose components are multiplied by
    ``scale`` and rounded down, so that scores are exact and alike on every machine.
    ``anchor`` tells by ``id`` which rows are anchors.  An anchor's positives are the
    rows of its label with the highest scores; a negative has another label and ``least``
    to ``most`` percent of the positive's score.  Higher scores come first, then smaller
    ids.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a NULL id, label or vector, or a NULL, infinite or NaN component, take no
    part.  Shorter vectors count as if filled up with zeros.  Rows of equal ids are never
    partners.  Anchors without positives, and positives without negatives, give no row.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    candidates = along_curve(rows.withColumn("vector", scaled))
    zones = block_zones(candidates)
    anchors = candidates.where(anchor).withColumn("group", F.expr(f"part div {TOGETHER}"))

    # The last positive within the anchor's own block is a bound for the search in the others.
    least_score, most_score = F.lit(float("-inf")), F.lit(float("inf"))
    own = anchors.select("group", "part", "block").distinct()
    near = best_in_windows(
        anchors.withColumn("windows", F.array(least_score, most_score)), candidates, own, positives, same_label=True
    )
    near = near.where(F.col("rank") == positives).select("row", "score")
    bounded = anchors.join(near, "row", "left")
    bounded = stored(bounded.withColumn("windows", F.array(F.coalesce("score", least_score), most_score)), "anchors")
    found = best_in_windows(bounded, candidates, needed_blocks(bounded, zones), positives, same_label=True)
    found = stored(found.select("row", F.col("rank") - 1, "other_id", "score").toDF("row", "window", "positive_id", "positive_score"), "positives")

    ends = F.array(F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100))
    windows = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("window", ends.alias("ends")))).alias("ends"))
    windowed = anchors.join(windows, "row").withColumn("windows", F.flatten("ends.ends").cast("array<double>")).drop("ends")
    windowed = stored(windowed, "anchor-windows")
    hard = best_in_windows(windowed, candidates, needed_blocks(windowed, zones), negatives, same_label=False)
    return (
        hard.join(found, ["row", "window"])
        .join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
