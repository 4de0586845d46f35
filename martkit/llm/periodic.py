"""Stretches of a text in which a few words repeat over and over.

A run is a stretch of words with period q (words q apart are equal) that no
neighbouring word extends.  It shows up as a maximal pair: two equal stretches, q
words apart, with different words before them and after them.  Every maximal pair
whose distance is short against its length is a run as it stands.

The pairs come from the suffix array of a text: its LCP intervals are merged from
the deepest upwards, each holding the places where its words occur, in text order
and classed by the word to their left.  When two intervals meet, their words differ
after the common part, so places from both sides with different left words make
maximal pairs.  Of those only neighbours in text order can be at a run's smallest
period, since a place between them would give a shorter one.

Texts are handled many at a time.  Only regions whose word groups recur at short
distances can hold runs, and only they are sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martkit.llm.common import free_name

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 4 << 20


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``words`` (numbers) in their order.

    Ranks by the first k words are doubled to 2k until all differ, and suffixes whose
    rank is settled are left alone."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    fresh = np.r_[True, words[order[1:]] != words[order[:-1]]]
    rank = np.empty(n, np.int64)
    k = 1
    # A rank is the first place of its group in the order; 0 is for the end of the text.
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(1, n + 1), 0))
    where = np.flatnonzero(~(fresh & np.r_[fresh[1:], True]))
    while len(where):
        open_ = order[where]
        next_ = np.where(open_ + k < n, rank[np.minimum(open_ + k, n - 1)], 0)
        own = rank[open_]
        by = np.lexsort((next_, own))
        open_, own, next_ = open_[by], own[by], next_[by]
        order[where] = open_
        fresh = np.r_[True, (own[1:] != own[:-1]) | (next_[1:] != next_[:-1])]
        rank[open_] = np.maximum.accumulate(np.where(fresh, where + 1, 0))
        where = where[~(fresh & np.r_[fresh[1:], True])]
        k *= 2
    return order


def common_lengths(words: list[int], order: list[int]) -> list[int]:
    """For each suffix in order, the number of words it shares with the one before."""
    n, shared, same = len(words), [0] * len(words), 0
    before = [-1] * n
    for i in range(1, n):
        before[order[i]] = order[i - 1]
    lengths = [0] * n
    for i in range(n):
        j = before[i]
        if j < 0:
            same = 0
            continue
        end = n - max(i, j)
        while same < end and words[i + same] == words[j + same]:
            same += 1
        lengths[i] = same
        same = max(same - 1, 0)
    for i in range(n):
        shared[i] = lengths[order[i]]
    return shared


def runs_of(words: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run in ``words``, sorted, that has at
    least ``least`` words and ``times`` periods."""
    if len(words) < 2:
        return []
    order = suffix_order(words).tolist()
    words = words.tolist()
    lengths = common_lengths(words, order)
    shallow = least - least // times  # the shortest common part of a pair that is a run
    found: dict[tuple[int, int], int] = {}

    def meet(some: list[int], others: list[int], depth: int) -> list[int]:
        if len(some) > len(others):
            some, others = others, some
        for place in some:
            at = bisect(others, place)
            for other in others[max(at - 1, 0) : at + 1]:
                first, period = min(place, other), abs(place - other)
                if depth + period >= max(least, times * period):
                    if not first or words[place - 1] != words[other - 1]:
                        key = first, depth + period
                        found[key] = min(period, found.get(key, period))
        if len(some) == 1:
            insort(others, some[0])
        else:
            others += some
            others.sort()
        return others

    open_: list[tuple[int, list[int]]] = []  # nested intervals: words in common, places
    for i, place in enumerate(order):
        depth, places = (lengths[i + 1] if i + 1 < len(order) else 0), [place]
        while open_ and open_[-1][0] > depth:
            above, earlier = open_.pop()
            places = meet(earlier, places, above)
        if open_ and open_[-1][0] == depth:
            open_[-1] = depth, meet(open_[-1][1], places, depth)
        elif depth >= shallow:
            open_.append((depth, places))
    return sorted((start, length, period) for (start, length), period in found.items())


def _regions(words: np.ndarray, text: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int, int, int]]:
    """(first, last, begin, end) such that every run starts at ``first`` to ``last`` of one
    region and lies within ``begin`` to ``end`` together with the words around it.

    In a run of period q all groups of a few words recur within q, except the last
    ones, and these beginnings span ``times``-1 periods.  So a beginning can only
    count while its group recurs within that part of an unbroken stretch of them.
    Groups are compared by a hash: equal hashes of different groups only make a
    region longer.
    """
    width = least - least // times
    if len(words) <= width:
        return
    groups = text[: len(words) - width + 1].astype(np.uint64)
    for k in range(width):
        groups = (groups ^ (groups >> np.uint64(29))) * _MIX + words[k : len(words) - width + 1 + k].astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    here, next_ = order[:-1], order[1:]
    again = (groups[here] == groups[next_]) & (text[here] == text[next_ + width - 1])
    start, gap = here[again], (next_ - here)[again]
    by = np.argsort(start)
    start, gap = start[by], gap[by]
    while len(start):
        breaks = np.flatnonzero((np.diff(start) != 1) | (text[start[1:]] != text[start[:-1]])) + 1
        bounds = np.r_[0, breaks, len(start)]
        sizes = np.diff(bounds)
        reach = (sizes + width - 1) // (times - 1)
        fits = gap <= np.repeat(reach, sizes)
        if fits.all():
            for a, b, most in zip(start[bounds[:-1]].tolist(), start[bounds[1:] - 1].tolist(), reach.tolist()):
                yield a, b, a - 1, b + width + most + 1
            return
        start, gap = start[fits], gap[fits]


def runs_of_texts(texts: list[list[int]], least: int = 6, times: int = 4) -> list[list[tuple[int, int, int]]]:
    """The runs of each of many texts, given as numbers for words."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.r_[0, np.cumsum(sizes)]
    words = np.fromiter((w for t in texts for w in t), np.int64, int(starts[-1]))
    text = np.repeat(np.arange(len(texts)), sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, last, begin, end in _regions(words, text, least, times):
        k = int(text[first])
        offset, begin, end = int(starts[k]), max(begin, int(starts[k])), min(end, int(starts[k + 1]))
        for start, length, period in runs_of(words[begin:end], least, times):
            if first <= begin + start <= last:
                found[k].append((begin + start - offset, length, period))
    return found


_RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False
)


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined, less those that a run holds after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def find_runs(df: DataFrame, text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``df`` with the columns ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists ``start`` (the number of its first word, from 0), ``length`` and
    ``period`` in words of every run of at least ``least`` words and ``times`` periods,
    sorted.  ``collapsed`` is the text with each run cut to its first period, its words
    joined by single spaces.  NULL and empty texts have no words and no runs.  Rows are
    handled one by one, so repeated rows get equal results, and whole texts are
    compared however long they are.  Columns of these names are replaced.
    """
    if least < times or times < 2:
        raise ValueError("a run has at least two periods and as many words as periods")
    new = T.StructType(
        [T.StructField("n_words", T.LongType()), T.StructField("runs", _RUNS), T.StructField("collapsed", T.StringType())]
    )
    df = df.select(*df.columns, df[text].alias(free_name(df.columns, "searched")))
    keep = [c for c in df.columns[:-1] if c.lower() not in {f.name for f in new}]
    schema = T.StructType([f for f in df.schema if f.name in keep] + list(new))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            rest = batch.select(keep)
            at = 0
            while at < len(texts):
                numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
                split, coded, size, begin = [], [], 0, at
                while at < len(texts) and size < _BATCH_BYTES:
                    data = (texts[at].as_py() or "").encode()
                    split.append(data.split())  # at exactly the space and ASCII controls 9 to 13
                    coded.append([numbers[w] for w in split[-1]])
                    size, at = size + len(data), at + 1
                runs = runs_of_texts(coded, least, times)
                done = [
                    pa.array(map(len, split), pa.int64()),
                    pa.array(
                        [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs],
                        pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])),
                    ),
                    pa.array([_collapse(w, r).decode() for w, r in zip(split, runs)], pa.string()),
                ]
                part = rest.slice(begin, at - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, *done], names=[*keep, *(f.name for f in new)])

    return df.mapInArrow(search, schema)
