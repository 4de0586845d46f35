"""Word n-gram language model with Katz backoff, trained and applied block by block.

Counts are discounted after Good and Turing, and what that frees goes to words not seen
after a context, in proportion to the model of the next lower order.  The backoff weights
make every context's probabilities sum to exactly one.

Documents are packed into blocks.  For each order, a block sends every n-gram it has just
once to the part of the model that holds its context.  There the counts of all blocks meet,
and each block gets the counts and context totals of its own n-grams back.  These tables,
partitioned by context and stored in the shared folder, are all that is needed to score the
block's tokens, from the highest order that knows them down to single words.

Words are told apart by 64-bit hashes.  One extra word stands for all that the training
texts lack.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from martkit.llm.common import bucketed, stored, table
from martkit.llm.language import in_fold

#: Counts up to this are discounted.
CUT = 5

_END, _START = 0, 1  # the first two words of every block
_MIX = np.uint64(0x9E3779B97F4A7C15)


def discounts(frequency: dict[int, int], cut: int = CUT) -> list[float]:
    """Good-Turing factors for counts 1 to ``cut``, given how many n-grams have
    each count up to ``cut`` + 1; higher counts are kept.

    Where the frequencies don't fall as the estimate needs (small tables), the
    factor takes half a count off instead.
    """
    n = [frequency.get(r, 0) for r in range(cut + 2)]
    kept = (cut + 1) * n[cut + 1] / n[1] if n[1] else 1.0
    factors = []
    for r in range(1, cut + 1):
        raw = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (raw - kept) / (1 - kept) if kept < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return factors


@dataclass
class Order:
    """What one order of the model has learned as a whole: its number of different
    n-grams and of tokens, and the factor of each count up to ``CUT``."""

    grams: int
    tokens: int
    factors: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(cls, learned: list[int]) -> Order:
        grams, tokens, *frequency = learned
        return cls(grams, tokens, np.array(discounts(dict(enumerate(frequency, 1)))), np.array(frequency[:CUT]))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.concatenate([[0.0], self.factors, [1.0]])[np.minimum(counts, CUT + 1)]

    def mass(self, totals: np.ndarray, frequency: np.ndarray) -> np.ndarray:
        """What is left of the counts of a context, as a share of their total, given how
        many of its n-grams have each count up to ``CUT``."""
        return 1 - frequency @ (np.arange(1, CUT + 1) * (1 - self.factors)) / np.maximum(totals, 1)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_buffer()), kind)


def token_blocks(df: DataFrame, order: int, size: int) -> DataFrame:
    """``id``, ``text`` and ``learn`` of about ``size`` bytes of texts in a row.

    ``words`` are the hashes of the block's different words, A-Z in lower case, and
    ``tokens`` their numbers text by text, each after ``order`` - 1 marks for its start
    and before one for its end."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def begin():
            numbers: defaultdict[bytes, int] = defaultdict(count(2).__next__)
            return numbers, [], [], [], 0

        def block():
            hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
            lists = [pa.ListArray.from_arrays([0, len(tokens)], pa.concat_arrays(column)) for column in (ids, learns)]
            ends = pa.array([np.cumsum([len(t) for t in tokens])], pa.list_(pa.int64()))
            data = [_pack(np.concatenate([np.array([1, 2], np.uint64), hashes])), _pack(np.concatenate(tokens))]
            return pa.RecordBatch.from_arrays([*lists, ends, *(pa.array([d]) for d in data)], names=names)

        numbers, tokens, ids, learns, held = begin()
        for batch in batches:
            for n, text in enumerate(batch.column(1)):
                data = (text.as_py() or "").encode().lower()
                own = [_START] * (order - 1) + [numbers[word] for word in data.split()] + [_END]
                tokens.append(np.array(own, np.uint32))
                ids.append(batch.column(0).slice(n, 1))
                learns.append(batch.column(2).slice(n, 1))
                held += len(data) + 1
                if held >= size:
                    yield block()
                    numbers, tokens, ids, learns, held = begin()
        if tokens:
            yield block()

    names = ["ids", "learns", "ends", "words", "tokens"]
    kinds = [T.ArrayType(df.schema["id"].dataType), T.ArrayType(T.BooleanType()), T.ArrayType(T.LongType()), T.BinaryType(), T.BinaryType()]
    return df.select("id", "text", "learn").mapInArrow(pack, T.StructType([T.StructField(*f) for f in zip(names, kinds)]))


class _Block:
    """The tokens of a block and, order by order, their n-grams and probabilities."""

    def __init__(self, row: dict[str, pa.Scalar], order: int, parts: int):
        self.words, self.tokens = _unpack(row["words"], np.uint64), _unpack(row["tokens"], np.uint32).astype(np.int64)
        self.ends, self.parts = row["ends"].values.to_numpy(), parts
        self.starts = np.concatenate([[0], self.ends[:-1]]) + order - 1
        sizes = self.ends - self.starts
        self.real = np.repeat(self.starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        self.learned = np.zeros(len(self.tokens))
        self.learned[self.real] = np.repeat(row["learns"].values.to_numpy(zero_copy_only=False).astype(bool), sizes)
        self.context, self.hashes = np.zeros(len(self.tokens), np.int64), np.zeros(1, np.uint64)
        self.p = np.ones(len(self.tokens))
        self.k = 0

    def next_order(self) -> None:
        """Number the n-grams of the next order in the order of the parts that hold them."""
        self.k += 1
        keys, self.gram = np.unique(self.context << 32 | self.tokens, return_inverse=True)
        context, word = keys >> 32, keys & 0xFFFFFFFF
        own = (self.hashes[context] ^ (self.hashes[context] >> np.uint64(31))) * _MIX + self.words[word]
        by = self.hashes[context] if self.k > 1 else self.words[word]
        part = ((by * _MIX) >> np.uint64(40)).astype(np.int64) * self.parts >> 24
        order = np.argsort(part, kind="stable")
        part, context = part[order], context[order]
        first = np.concatenate([[True], (context[1:] != context[:-1]) | (part[1:] != part[:-1])])
        self.first = np.flatnonzero(first)  # the first n-gram of each context
        self.cuts = np.searchsorted(part, np.arange(self.parts + 1))
        self.context_cuts = np.searchsorted(self.first, self.cuts)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.gram = place[self.gram]
        self.gram_words, self.gram_contexts = self.words[word[order]], self.hashes[context[self.first]]
        self.context, self.hashes = np.concatenate([[0], self.gram[:-1]]), own[order]

    def questions(self, parts: range) -> Iterator[tuple[int, list[bytes]]]:
        """For each of some parts its contexts, their numbers of n-grams, and the last words, counts
        and lower probabilities of these."""
        counts = np.bincount(self.gram, self.learned, len(self.gram_words)).astype(np.uint32)
        lower = np.zeros(len(counts))
        lower[self.gram] = self.p
        sizes = np.diff(self.first, append=len(counts)).astype(np.uint32)
        for part in parts:
            own, contexts = (slice(cuts[part], cuts[part + 1]) for cuts in (self.cuts, self.context_cuts))
            if own.start < own.stop:
                yield part, [_pack(a) for a in (self.gram_contexts[contexts], sizes[contexts], self.gram_words[own], counts[own], lower[own])]

    def take(self, answers: list[dict[str, pa.Scalar]], learned: Order) -> None:
        """Work out the tokens' probabilities in this order from the model's answers."""
        answers = sorted(answers, key=lambda a: a["part"].as_py())
        join = lambda name, kind: np.concatenate([_unpack(a[name], kind) for a in answers])
        self.counts = join("counts", np.uint32)[self.gram]
        seen = learned.discounted(self.counts)
        if self.k == 1:
            self.single = self.counts
            mass = float(learned.mass(np.array(learned.tokens), learned.frequency)) if learned.tokens else 0.0
            # Some probability must be left for unknown words, also where no count was discounted.
            spare = max(1 - mass, 1 / (learned.tokens + 1))
            self.p = np.where(self.counts > 0, seen / max(learned.tokens, 1) * ((1 - spare) / mass if mass else 1.0), spare)
            return
        totals, lower = join("totals", np.int64).reshape(-1, CUT + 1), join("lower", np.float64)
        total, mass = totals[:, 0], learned.mass(totals[:, 0], totals[:, 1:])
        # A context whose counts all stay whole would leave nothing for other words: it counts as one larger.
        scale = np.where(mass > 1 - 1e-9, total / (total + 1), 1.0)
        backoff = np.where(total > 0, (1 - mass * scale) / (1 - lower), 1.0)
        of = np.searchsorted(self.first, self.gram, "right") - 1
        self.p = np.where(self.counts > 0, seen * scale[of] / np.maximum(total[of], 1), backoff[of] * self.p)


def _count(rows: pa.Table) -> pa.Table:
    """Adds up what the blocks have of one part of the model, and answers each of them."""
    kinds = {"contexts": np.uint64, "sizes": np.uint32, "words": np.uint64, "counts": np.uint32, "lower": np.float64}
    own = [[_unpack(row, kind) for row in rows[name]] for name, kind in kinds.items()]
    contexts = np.concatenate([np.repeat(c, s) for c, s in zip(own[0], own[1])])
    words, counts, lower = (np.concatenate(column) for column in own[2:])
    order = np.lexsort((words, contexts))
    contexts, words = contexts[order], words[order]
    new_context = np.concatenate([[True], contexts[1:] != contexts[:-1]])
    new = new_context | np.concatenate([[True], words[1:] != words[:-1]])
    grams = np.flatnonzero(new)
    total = np.add.reduceat(counts[order].astype(np.int64), grams)
    starts = np.flatnonzero(new_context[grams])
    groups = [total, *((total == r).astype(np.int64) for r in range(1, CUT + 1))]
    totals = np.stack([np.add.reduceat(g, starts) for g in groups], 1)
    seen = np.add.reduceat(np.where(total > 0, lower[order][grams], 0.0), starts)

    gram_of, context_of = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    gram_of[order], context_of[order] = np.cumsum(new) - 1, np.cumsum(new_context) - 1
    found, at = [], 0
    for sizes in own[1]:
        here = slice(at, at + int(sizes.sum()))
        first = at + np.concatenate([[0], np.cumsum(sizes[:-1], dtype=np.int64)])
        at = here.stop
        found.append([_pack(total[gram_of[here]].astype(np.uint32)), _pack(totals[context_of[first]]), _pack(seen[context_of[first]])])
    learned = [int((total > 0).sum()), int(total.sum()), *(int((total == r).sum()) for r in range(1, CUT + 2))]
    answers = [pa.array([f[k] for f in found], pa.binary()) for k in range(3)]
    whole = pa.array([learned] + [None] * (len(found) - 1), pa.list_(pa.int64()))
    return pa.table([rows["block"], rows["part"], *answers, whole], names=["block", "part", "counts", "totals", "lower", "learned"])


def score_texts(
    df: DataFrame, id: str, text: str = "text", learn: str = "learn", order: int = 2,
    block_bytes: int = 6_000_000, part_tokens: int = 2_000_000, waves: int = 3,
) -> DataFrame:
    """Log10 probability of every text in a model of order ``order``, learned from the
    texts for which the column ``learn`` is true.

    Returns for each row its ``id``, ``learn``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (of single words with one added
    to every count) and ``score``.  NULL and empty texts have their end as the only token.
    Repeated rows are scored each; a NULL in ``learn`` counts as false.  Without training
    texts all words are unknown and every probability is 1.

    A task works on blocks of ``block_bytes`` of text and on parts of about ``part_tokens``
    n-grams.  The parts are counted in ``waves``, which bounds what is shuffled at a time.
    """
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    blocks = token_blocks(rows, order, block_bytes).withColumn("block", F.monotonically_increasing_id())
    blocks = bucketed(blocks, "block", 64, "token-blocks")
    tokens = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    parts = -(-tokens // part_tokens) or 1
    learned: list[Order] = []

    def known(row: dict[str, pa.Scalar]) -> _Block:
        """The block with its tokens' probabilities in the orders learned so far."""
        block = _Block(row, order, parts)
        for k, whole in enumerate(learned, 1):
            block.next_order()
            block.take([dict(answer.items()) for answer in row[f"order{k}"]], whole)
        return block

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
        for batch in batches:
            for n in range(batch.num_rows):
                yield {name: batch.column(name)[n] for name in batch.schema.names}

    def counted(wave: int) -> DataFrame:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in each(batches):
                block = known(row)
                block.next_order()
                for part, columns in block.questions(range(wave, parts, waves if learned else 1)):
                    keys = [pa.array([part], pa.int32()), pa.array([row["block"].as_py()])]
                    yield pa.RecordBatch.from_arrays([*keys, *(pa.array([c]) for c in columns)], names=asked)

        asks = blocks.mapInArrow(ask, question)
        return stored(asks.groupBy("part").applyInArrow(_count, answer), f"model-{len(learned) + 1}-{wave}")

    asked = ["part", "block", "contexts", "sizes", "words", "counts", "lower"]
    question = "part int, block long, contexts binary, sizes binary, words binary, counts binary, lower binary"
    answer = "block long, part int, counts binary, totals binary, lower binary, learned array<long>"
    for k in range(1, order + 1):
        answers = reduce(DataFrame.union, map(counted, range(min(waves, parts) if k > 1 else 1)))
        whole = answers.agg(*[F.coalesce(F.sum(F.get("learned", F.lit(i))), F.lit(0)) for i in range(CUT + 3)]).first()
        own = answers.groupBy("block").agg(F.collect_list(F.struct("part", "counts", "totals", "lower")).alias(f"order{k}"))
        blocks = blocks.join(own.hint("shuffle_hash"), "block")
        learned = [*learned, Order.of(list(whole))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = learned[0]
        for row in each(batches):
            block = known(row)
            base = np.log10((block.single + 1.0) / (single.tokens + single.grams + 1))
            sums = lambda values: np.add.reduceat(values[block.real], np.concatenate([[0], np.cumsum(block.ends - block.starts)[:-1]]))
            columns = [
                row["ids"].values, row["learns"].values, pa.array(block.ends - block.starts), pa.array(sums((block.single > 0).astype(np.int64))),
                pa.array(np.full(len(block.ends), single.tokens)), pa.array(sums(base)), pa.array(sums(np.log10(block.p))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [rows.schema["id"].dataType, T.BooleanType(), *[T.LongType()] * 3, *[T.DoubleType()] * 2]
    return blocks.mapInArrow(score, T.StructType([T.StructField(*f) for f in zip(names, kinds)])).withColumnRenamed("id", id)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents, learned from six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (~in_fold(F.col("doc_id"), 7, 2)).alias("learn"))
    return score_texts(docs, "doc_id").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
