"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; documents link when theirs differ in a few.  To
find such pairs without comparing all, a fingerprint is cut into three
segments.  With at most four differing bits over three segments, either one
segment is equal, or two of them differ in one bit each.  The first case is
found by the segment's value.  For the second, each segment is decoded in the
[23,12] Golay code to the codewords near it: two segments one bit apart always
have a codeword in common.  Pairs that share a key are then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.llm.common import stored, table
from martkit.llm.components import connected_components

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Most differing bits for which the keys above find every pair.
MOST_BITS = 4

_GENERATOR = 0b110001110101  # of the Golay code, as a polynomial over GF(2)


@cache
def _nearby_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each of the 2048 syndromes, six errors that lead to codewords nearby;
    and the syndromes of the 23 single bits.

    The first error is the lightest.  Words three bits from their codeword have
    five more codewords at distance four; for all others it is repeated.
    """
    syndromes = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(bit, 10, -1):
            if rest >> high & 1:
                rest ^= _GENERATOR << (high - 11)
        syndromes.append(rest)
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= syndromes[bit]
            found[syndrome].append(sum(1 << bit for bit in bits))
    return np.array([(errors * 6)[:6] for errors in found], dtype=np.int64), np.array(syndromes, dtype=np.int64)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers (12 bits) of the six codewords near each 23-bit word, the nearest first."""
    patterns, syndromes = _nearby_patterns()
    syndrome = np.zeros(len(words), dtype=np.int64)
    for bit in range(23):
        syndrome ^= (words >> bit & 1) * syndromes[bit]
    return (words[:, None] ^ patterns[syndrome]) >> 11


def candidate_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, one row each; some repeat within a row."""
    parts = [(fingerprints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    near = [nearby_codewords(part) for part in parts]
    keys = [(k << 24 | part)[:, None] for k, part in enumerate(parts)]
    for k, (i, j) in enumerate(combinations(range(3), 2), start=3):
        keys.append(k << 24 | near[i][:, :1] << 12 | near[j])
        keys.append(k << 24 | near[i][:, 1:] << 12 | near[j][:, :1])
    return np.concatenate(keys, axis=1)


def fingerprint(text: str | None, length: int) -> int:
    """SimHash of the text's shingles of ``length`` words, repeats included."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(length, len(found)) - 1
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], 42) for s, e in zip(starts[: len(found) - span].tolist(), ends[span:].tolist())],
        dtype="<u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # the bits of a very long text take eight times its hashes
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, text: str, length: int, name: str = "fingerprint") -> DataFrame:
    """``df`` without its text, with the fingerprint as a signed long; 0 for
    texts without a word and for NULL."""
    rest = df.drop(text)
    at, names = df.columns.index(text), [*rest.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), length) for t in batch.column(at)], dtype=np.uint64)
            columns = [c for k, c in enumerate(batch.columns) if k != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints.view(np.int64))], names=names)

    return df.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField(name, T.LongType())]))


def _pairs_in_runs(keys: np.ndarray, prints: np.ndarray, bits: int, small: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys; both arrays are sorted by key.

    Short runs of equal keys are compared pair by pair, all runs at once.  In
    long ones the search walks from link to link and compares each fingerprint
    with those not yet reached, so a cluster gives one link for each member.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [], []
    size = np.repeat(sizes, sizes)
    short = np.flatnonzero(size <= small)
    for shift in range(1, min(small, int(sizes.max(initial=0)))):
        short = short[short + shift < len(keys)]
        short = short[keys[short] == keys[short + shift]]
        near = short[np.bitwise_count(prints[short] ^ prints[short + shift]) <= bits]
        left.append(prints[near])
        right.append(prints[near + shift])
    for start, n in zip(starts[sizes > small], sizes[sizes > small]):
        rest = np.unique(prints[start : start + n])
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = np.bitwise_count(rest ^ one) <= bits
                if near.any():
                    left.append(np.full(near.sum(), one))
                    right.append(rest[near])
                    reached.extend(rest[near])
                    rest = rest[~near]
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _midpoints(bits: int) -> list[int]:
    """All 64-bit patterns with at most half of ``bits`` ones."""
    return [sum(1 << b for b in ones) for w in range(bits // 2 + 1) for ones in combinations(range(64), w)]


def fingerprint_links(prints: DataFrame, bits: int = MOST_BITS, most_in_run: int = 100_000) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at most ``bits``
    apart, directly or over others.

    ``prints`` has one column of longs without repeats.  Fingerprints meet by
    key, one task comparing those with equal keys.  A key that more than
    ``most_in_run`` of them share is left out there and searched by middle
    points instead: fingerprints at most four bits apart are both at most two
    bits from some third value, and only about two thousand values lie that
    close to any point, so no group is large however many near copies exist.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be 0 to {MOST_BITS}")
    name = prints.columns[0]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(own), 10_000):
                part = own[at : at + 10_000]
                keys = np.sort(candidate_keys(part), axis=1)
                fresh = np.concatenate([np.ones((len(part), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
                owners = np.repeat(part, fresh.sum(axis=1)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[fresh]), pa.array(owners)], names=["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b, hot=False):
            a, b = (pa.array(x.view(np.int64)) for x in (a, b))
            return pa.RecordBatch.from_arrays([a, b, pa.array(np.full(len(a), hot))], names=["a", "b", "hot"])

        keys, held, skipped = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            if skipped is not None:
                n = np.searchsorted(keys, skipped, side="right")
                yield out(held[:n], held[:n], hot=True)
                keys, held = keys[n:], held[n:]
            if not len(keys):
                continue
            whole = np.searchsorted(keys, keys[-1])  # the last key's run may go on in the next batch
            yield out(*_pairs_in_runs(keys[:whole], held[:whole], bits))
            keys, held = keys[whole:], held[whole:]
            if len(keys) > most_in_run:
                skipped = keys[0]
                yield out(held, held, hot=True)
                keys, held = keys[:0], held[:0]
        yield out(*_pairs_in_runs(keys, held, bits))

    met = stored(
        prints.select(F.col(f"`{name}`"))
        .mapInArrow(keyed, "key long, print long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(linked, "a long, b long, hot boolean")
        .distinct(),
        "fingerprint-links",
    )
    crowded = met.where("hot").select("a")
    if crowded.isEmpty():
        return met.select("a", "b")
    signed = [m - (1 << 64) if m >> 63 else m for m in _midpoints(bits)]
    middle = crowded.select("a", F.explode(F.transform(F.array(*map(F.lit, signed)), lambda m: m.bitwiseXOR(F.col("a")))).alias("m"))
    around = middle.groupBy("m").agg(F.collect_set("a").alias("near")).where(F.size("near") > 1)
    star = around.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b")
    return met.where("not hot").select("a", "b").union(star.distinct())


def near_copies(df: DataFrame, id: str, text: str, length: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """One row per row of ``df``: ``id``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints over shingles of ``length`` words differ in
    at most ``bits`` bits are linked, and ``component_id`` is the smallest id
    reachable over links, itself included.  Texts without a word, NULL among
    them, all have fingerprint 0 and are linked like any other.  Repeated rows
    stay repeated; a NULL id stays NULL and is never the smallest unless its
    whole group has none.  An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(df.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", length), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint-groups")
    groups = connected_components(fingerprint_links(first.select("fingerprint"), bits))
    roots = groups.select(F.col("node").alias("fingerprint"), "component").union(
        groups.select(F.col("component").alias("fingerprint"), "component").distinct()
    )
    members = roots.join(first, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = members.join(smallest, "component").select("fingerprint", "smallest")
    ids = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return prints.join(ids, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def hexadecimal(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_copies(table(spark, folder, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", hexadecimal(F.col("fingerprint")))
