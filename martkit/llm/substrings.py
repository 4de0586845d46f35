"""Removal of long byte strings that occur more than once in a corpus.

The suffixes of all texts are sorted to bring equal beginnings together, one
bucket of suffixes at a time, so that neither memory nor disk has to hold the
order of the whole corpus.  Only beginnings of a fixed length matter here, and
two independent fingerprints of that many bytes stand for them: they decide any
tie in one comparison, however long the texts agree.

Texts are first packed into blocks of about a megabyte.  Neighbouring positions are
taken together in short stretches, and a first comparison settles most of them whole:
stretches that are unlike any other, and those that occur again as they are.  Only
around the ends of repeated passages, where a stretch is repeated in part, are its
suffixes sorted one by one.  Of equal beginnings within a block only one is sent to be
compared, so a very common string costs one entry per block.  Suffixes whose beginning
occurs again are reported back to their block as positions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.llm.common import bucketed, stored, table

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it can be divided by modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTES, _OTHER_BYTES = np.random.default_rng(20).integers(0, 1 << 64, (2, 256), dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def beginnings(data: np.ndarray, length: int, values: np.ndarray = _BYTES, run: int = 1 << 17) -> np.ndarray:
    """64-bit fingerprints of the ``length`` bytes from each position on, worked
    out for ``run`` positions at a time to stay within the processor's cache.
    Other random ``values`` of the 256 bytes give independent fingerprints."""
    up, down = _powers(int(_STEP), run + length), _powers(int(_BACK), run + length)
    prints = np.empty(max(0, len(data) - length + 1), np.uint64)
    for at in range(0, len(prints), run):
        part = data[at : at + run + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        own = prints[at : at + run]
        np.multiply(sums[length:] - sums[:-length], down[: len(own)], out=own)
        own ^= own >> np.uint64(32)  # the low bits of such sums are weak, and buckets are told by the high ones
        own *= _STEP
    return prints


def _packed(places: np.ndarray) -> bytes:
    """Rising positions as compressed steps."""
    return zlib.compress(np.diff(places, prepend=np.uint32(0)).tobytes(), 1)


def _unpacked(places: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(places), np.uint32), dtype=np.int64)


def text_blocks(df: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """The texts' bytes one after the other in rows of about ``size`` bytes, with
    their ids and ends; a longer text has a row of its own."""
    rows = df.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids, texts):
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            ids = pa.ListArray.from_arrays([0, len(ids)], pa.concat_arrays(ids))
            return pa.RecordBatch.from_arrays(
                [ids, pa.array([ends], pa.list_(pa.int64())), pa.array([b"".join(texts)], pa.binary())],
                names=["ids", "ends", "data"],
            )

        ids, texts, held = [], [], 0
        for batch in batches:
            for n, data in enumerate(batch.column(1)):
                ids.append(batch.column(0).slice(n, 1))
                texts.append(data.as_py())
                held += len(texts[-1])
                if held >= size:
                    yield block(ids, texts)
                    ids, texts, held = [], [], 0
        if texts:
            yield block(ids, texts)

    fields = [("ids", T.ArrayType(rows.schema["id"].dataType)), ("ends", T.ArrayType(T.LongType())), ("data", T.BinaryType())]
    return rows.mapInArrow(pack, T.StructType([T.StructField(*f) for f in fields]))


def _told_apart(prints: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by both fingerprints, and where in it another string begins."""
    order = np.argsort(prints)
    first, second = prints[order], others[order]
    same = first[1:] == first[:-1]
    if (same & (second[1:] != second[:-1])).any():  # different strings met in one fingerprint
        order = np.lexsort((others, prints))
        first, second = prints[order], others[order]
        same = first[1:] == first[:-1]
    return order, np.concatenate([np.ones(min(1, len(order)), bool), ~same | (second[1:] != second[:-1])])


def _over_windows(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """The smallest or largest of the ``width`` values from each position on."""
    n = len(values)
    padded = np.full((-(-n // width) + 1) * width, worst, np.uint64)
    padded[:n] = values
    padded = padded.reshape(-1, width)
    onwards = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(onwards[:n], best.accumulate(padded, axis=1).ravel()[width - 1 : width - 1 + n])


def _stretches(lowest: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of up to ``most`` equal values other than 0."""
    edges = np.flatnonzero(np.concatenate([np.ones(min(1, len(lowest)), bool), lowest[1:] != lowest[:-1]]))
    sizes = np.diff(edges, append=len(lowest))
    edges, sizes = edges[lowest[edges] > 0], sizes[lowest[edges] > 0]
    pieces = -(-sizes // most)
    starts = _ranges(edges, pieces, most)
    return starts, np.minimum(most, np.repeat(edges + sizes, pieces) - starts)


def _ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """From each start on, as many numbers as its size says."""
    return np.repeat(starts - step * (np.cumsum(sizes) - sizes), sizes) + step * np.arange(sizes.sum())


def marks(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position the mark of the string of ``length`` bytes there, and the
    marks of all stretches of positions that share one.

    A string's mark is the smallest fingerprint of half its length within it.  So equal
    strings have equal marks, and a mark with one stretch in the corpus belongs to strings
    that occur once.  A position whose string would reach into the next text has mark 0.
    """
    half = length // 2
    prints = beginnings(data, half) if len(data) >= half else np.zeros(0, np.uint64)
    width = length - half + 1
    lowest = np.zeros(len(data), np.uint64)
    lowest[: len(prints)] = _over_windows(prints, width, np.minimum, (1 << 64) - 1)
    for end in ends:
        lowest[max(0, end - length + 1) : end] = 0
    return lowest, lowest[_stretches(lowest, width)[0]]


_WHOLE, _PARTLY = 1, 2


class _Block:
    """The stretches of a block of texts, and the different ones among them.

    A stretch is no longer than a string, so its first and its last string hold all of
    its bytes, and their fingerprints stand for it.
    """

    def __init__(self, data: pa.Scalar, ends: pa.Scalar, length: int):
        data = np.frombuffer(data.as_buffer(), np.uint8)
        self.prints, self.others = beginnings(data, length), beginnings(data, length, _OTHER_BYTES)
        lowest, own = marks(data, ends.values.to_numpy(), length)
        self.starts, self.sizes = _stretches(lowest, length - length // 2 + 1)
        last, sizes = self.starts + self.sizes - 1, self.sizes.astype(np.uint64)
        first, second = ((p[self.starts] * _STEP + p[last]) * _STEP + sizes for p in (self.prints, self.others))
        # Marks are the smallest of many values and so lie close together.  Multiplied, they
        # are still different, but spread evenly over the whole range, which is cut into parts.
        spread = own * _STEP
        order = np.lexsort((second, first, spread))
        new = _new(spread[order], first[order], second[order])
        self.kind = np.empty(len(order), np.int64)  # the number of each stretch's kind, by rising spread marks
        self.kind[order] = np.cumsum(new) - 1
        self.kinds = [values[order[new]] for values in (spread, first, second)]
        # A mark found twice within a stretch can mean that some of its strings are equal.
        width = length - length // 2 + 1
        reach = self.sizes + width - 1
        halves = beginnings(data, length // 2)[_ranges(self.starts, reach)] == np.repeat(own, reach)
        inner = np.bincount(np.repeat(self.kind, reach)[halves], minlength=new.sum())
        copies = np.bincount(self.kind, minlength=new.sum())
        self.again = ((copies > 1) * _WHOLE + (inner > copies) * _PARTLY).astype(np.uint8)


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _repeated_marks(blocks: DataFrame, length: int, parts: int) -> DataFrame:
    """What is known of each ``block``'s kinds of stretches, by ``part`` of the marks.

    A kind is ``_WHOLE`` if it occurs again as it is.  It is ``_PARTLY`` if its strings
    have to be compared one by one, as a stretch with the same mark is not repeated whole
    or strings may be equal within it; of equal stretches one is chosen for that.
    ``partly`` counts those.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ends, data in zip(*(batch.column(k) for k in range(3))):
                own = _Block(data, ends, length)
                limits = np.arange(1, parts, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(parts)
                cuts = [0, *np.searchsorted(own.kinds[0] >> np.uint64(32), limits), len(own.again)]
                cuts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
                columns = [
                    pa.array(range(parts), pa.int32()),
                    pa.array([block.as_py()] * parts, pa.int64()),
                    *(pa.array([values[k].tobytes() for k in cuts], pa.binary()) for values in (*own.kinds, own.again)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    def compare(rows: pa.Table) -> pa.Table:
        own, first, second = (np.frombuffer(b"".join(rows[k].to_pylist()), np.uint64) for k in names[2:5])
        again = np.frombuffer(b"".join(rows["again"].to_pylist()), np.uint8)
        order = np.lexsort((second, first, own))
        new, mark = _new(own[order], first[order], second[order]), _new(own[order])
        kind, mark = np.cumsum(new) - 1, np.cumsum(mark) - 1
        whole = (np.bincount(kind) + np.bincount(kind, again[order] & _WHOLE) > 1)[kind]
        single = np.bincount(mark, ~whole) > 0
        partly = new & ((single & (np.bincount(mark, new) > 1))[mark] | ~whole & (again[order] & _PARTLY > 0))
        found = np.empty(len(order), np.uint8)
        found[order] = whole * _WHOLE + partly * _PARTLY
        cuts = np.cumsum([len(a) for a in rows["again"].to_pylist()])[:-1]
        found = np.split(found, cuts)
        counts = pa.array([int((f >= _PARTLY).sum()) for f in found], pa.int64())
        found = pa.array([f.tobytes() for f in found], pa.binary())
        return pa.table({"part": rows["part"], "block": rows["block"], "marks": found, "partly": counts})

    names = ["part", "block", "own", "first", "second", "again"]
    schema = "part int, block long, own binary, first binary, second binary, again binary"
    sent = blocks.select("block", "ends", "data").mapInArrow(send, schema)
    found = sent.groupBy("part").applyInArrow(compare, "part int, block long, marks binary, partly long")
    return found.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("part", "marks"))).alias("marks"), F.sum("partly").alias("partly")
    )


def _suffixes_of_bucket(blocks: DataFrame, length: int, bucket: int, buckets: int, parts: int) -> DataFrame:
    """Fingerprints and positions of the bucket's suffixes, by part and block: one
    for each string, and as ``known`` all places of those that are found repeated.

    What the ``marks`` say of the block's stretches decides what is sent: all strings of
    those repeated in part, and the first one of those repeated whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ends, data, found in zip(*(batch.column(k) for k in range(4))):
                own = _Block(data, ends, length)
                found = np.frombuffer(b"".join(part["marks"] for part in found.as_py() or []), np.uint8)[own.kind]
                whole = found & _WHOLE > 0
                sizes = np.where(found & _PARTLY > 0, own.sizes, whole)
                places = _ranges(own.starts, sizes)
                places = places[_share(own.prints[places], buckets * parts) // parts == bucket].astype(np.uint32)
                prints, others = own.prints[places], own.others[places]
                order, new = _told_apart(prints, others)
                again = ~new
                again[:-1] |= ~new[1:]
                part = _share(prints[order], buckets * parts) % parts
                cuts = np.searchsorted(part, np.arange(parts + 1))  # parts rise with the fingerprints
                home = np.where(whole, _share(own.prints[own.starts], buckets * parts) - bucket * parts, -1)
                rows = []
                for p in np.flatnonzero(np.diff(cuts)):
                    here = slice(cuts[p], cuts[p + 1])
                    one, known = order[here][new[here]], places[order[here][again[here]]]
                    settled = _ranges(own.starts[home == p], own.sizes[home == p]).astype(np.uint32)
                    known = _packed(np.union1d(known, settled))
                    rows.append((p, prints[one].tobytes(), others[one].tobytes(), places[one].tobytes(), known))
                columns = [
                    pa.array([row[0] for row in rows], pa.int32()),
                    pa.array([block.as_py()] * len(rows), pa.int64()),
                    *(pa.array([row[k] for row in rows], pa.binary()) for k in range(1, 5)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "prints", "others", "places", "known"])

    schema = "part int, block long, prints binary, others binary, places binary, known binary"
    return blocks.select("block", "ends", "data", "marks").mapInArrow(run, schema)


def _share(prints: np.ndarray, shares: int) -> np.ndarray:
    """Which of so many equal ranges the fingerprints fall in."""
    return ((prints >> np.uint64(40)) * np.uint64(shares) >> np.uint64(24)).astype(np.int64)


def _repeated(suffixes: DataFrame, parts: int) -> DataFrame:
    """The positions, by block, of suffixes whose fingerprints occur again."""

    def ties(part: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, bytes]]) -> Iterator[pa.RecordBatch]:
        order, new = _told_apart(np.concatenate([p[1] for p in part]), np.concatenate([p[2] for p in part]))
        again = np.zeros(len(order), bool)
        again[order[1:][~new[1:]]] = again[order[:-1][~new[1:]]] = True
        found, at = [], 0
        for block, own, _, places, known in part:
            here = np.union1d(places[again[at : at + len(own)]], _unpacked(known)).astype(np.uint32)
            at += len(own)
            if len(here):
                found.append((block, _packed(here)))
        columns = [pa.array([b for b, _ in found], pa.int64()), pa.array([p for _, p in found], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, now = [], None
        for batch in batches:
            for number, block, prints, others, places, known in zip(*(c.to_pylist() for c in batch.columns)):
                if number != now and part:
                    yield from ties(part)
                    part = []
                now = number
                prints, others = np.frombuffer(prints, np.uint64), np.frombuffer(others, np.uint64)
                part.append((block, prints, others, np.frombuffer(places, np.uint32), known))
        if part:
            yield from ties(part)

    spread = suffixes.repartition(parts, "part").sortWithinPartitions("part")
    return spread.mapInArrow(run, "block long, places binary")


def without_repeats(
    df: DataFrame,
    id: str,
    text: str = "text",
    length: int = 200,
    buckets: int = 4,
    sorted_at_once: int = 1_000_000,
    block_bytes: int = 1_000_000,
) -> DataFrame:
    """Every text less the bytes that lie in a string of ``length`` bytes found
    more than once.

    Returns for each row its ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``, the remaining UTF-8 bytes.  All places of a
    repeated string go, the first too; strings never reach over the end of a
    text.  NULL counts as empty, and repeated rows remove each other if long
    enough.  At most one in ``buckets`` of all suffixes is on disk at a time, which takes
    up to as many passes; a task sorts about ``sorted_at_once`` suffixes.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = text_blocks(df, id, text, block_bytes).withColumn("block", F.monotonically_increasing_id())
    blocks = bucketed(blocks, "block", max(64, total // (32 * block_bytes)), "text-blocks")
    several = stored(_repeated_marks(blocks, length, -(-total // (32 * sorted_at_once)) or 1), "repeated-marks")
    unsettled = (several.agg(F.sum("partly")).first()[0] or 0) * (length - length // 2 + 1)
    buckets = min(buckets, -(-unsettled * buckets // max(1, total))) or 1
    parts = -(-unsettled // (buckets * sorted_at_once)) or 1
    marked = blocks.join(several.hint("shuffle_hash"), "block", "left")
    passes = [
        stored(_repeated(_suffixes_of_bucket(marked, length, bucket, buckets, parts), parts), f"repeats-{bucket}")
        for bucket in range(buckets)
    ]
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    found = found.groupBy("block").agg(F.collect_list("places").alias("places"))
    ids = blocks.schema["ids"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owners, ends, data, lists in zip(*batch.columns):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for places in lists.as_py() or []:
                    places = _unpacked(places)
                    change[places] += 1
                    change[places + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows, start = [], 0
                for end in ends.values.to_numpy():
                    own = gone[start:end]
                    runs = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    rows.append((len(own), int(own.sum()), runs, data[start:end][~own].tobytes()))
                    start = end
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([owners.values, *columns], names=names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    kinds = [ids, T.LongType(), T.LongType(), T.LongType(), T.BinaryType()]
    schema = T.StructType([T.StructField(*f) for f in zip(names, kinds)])
    joined = blocks.join(found.hint("shuffle_hash"), "block", "left").select("ids", "ends", "data", "places")
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 repeated bytes."""
    return without_repeats(table(spark, folder, "documents"), "doc_id").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
