"""Languages of documents, word by word, by a linear-chain conditional random field.

Each word is scored from its affixes, letter n-grams and itself (the lexicon),
and learned transitions tie neighbouring words together, so a text that
switches between languages is labelled stretch by stretch.  A document gets the
language with the most probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.chain_field import ChainField, fit_chain_field, in_rows
from martkit.llm.common import table

UNKNOWN = "und"
_EDGES = ".,;:!?\"'`()[]{}<>|=*#$%&«»“”’…-0123456789"
_N_FEATURES = 1 << 16
_WIDTH = 16
_LONGEST = _WIDTH - 7 + 2  # letters of a word with as many n-grams as there is room for


def word_features(word: str) -> list[int]:
    """Feature numbers of a lower-case word, filled up with 0: the word, its
    first and last one to three letters and its n-grams of three letters."""
    grams = [word[i : i + 3] for i in range(len(word) - 2)]
    said = [f"w{word}", *(f"p{word[:k]}" for k in (1, 2, 3)), *(f"s{word[-k:]}" for k in (1, 2, 3))]
    said += [f"g{gram}" for gram in grams[: _WIDTH - len(said)]]
    numbers = [1 + crc32(f.encode("utf-8", "surrogatepass")) % (_N_FEATURES - 1) for f in said]
    return numbers + [0] * (_WIDTH - len(numbers))


def bare_words(text: str) -> list[str]:
    """The text's words in lower case without marks and digits at their edges.

    Longer ones than features have room for, such as whole sentences in writing without
    spaces, are cut into pieces that share two letters, so every n-gram is in one."""
    words = [word for raw in text.lower().split() if (word := raw.strip(_EDGES))]
    if max(map(len, words), default=0) <= _LONGEST:
        return words
    return [word[at : at + _LONGEST] for word in words for at in range(0, max(1, len(word) - 2), _LONGEST - 2)]


class LanguageField:
    """A trained chain field with its languages; remembers the scores of words."""

    def __init__(self, field: ChainField, languages: list[str], remembered: int = 400_000):
        self.field, self.languages, self.remembered = field, languages, remembered
        self._known: dict[str, int] = {}
        self._scores = np.zeros((0, len(languages)), dtype=np.float32)

    def __reduce__(self):
        return LanguageField, (self.field, self.languages, self.remembered)

    def word_scores(self, words: list[str]) -> np.ndarray:
        if len(self._known) > self.remembered:
            self._known, self._scores = {}, self._scores[:0]
        known = self._known
        fresh = [word for word in dict.fromkeys(words) if word not in known]
        if fresh:
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            features = np.array([word_features(word) for word in fresh])
            self._scores = np.concatenate([self._scores, self.field.emissions(features).astype(np.float32)])
        return self._scores[[known[word] for word in words]]

    def word_odds(self, texts: list[list[str]], run: int = 128, beyond: int = 12) -> np.ndarray:
        """Language probabilities of all words of the texts, one after the other.
        Long texts are labelled in runs of ``run`` words, each with ``beyond`` words of
        its neighbours, so that transitions count at the cuts too."""
        cuts, start = [], 0
        for text in texts:
            end = start + len(text)
            cuts += [(max(start, at - beyond), at, min(end, at + run), min(end, at + run + beyond)) for at in range(start, end, run)]
            start = end
        if not cuts:
            return np.zeros((0, len(self.languages)))
        first, begin, end, last = np.array(cuts).T
        lengths = last - first
        places = np.arange(lengths.max())
        scores = self.word_scores([word for text in texts for word in text])
        inside = places < lengths[:, None]
        odds = self.field.label_odds(in_rows(scores[(first[:, None] + places)[inside]], lengths), lengths)
        return odds[(places >= (begin - first)[:, None]) & (places < (end - first)[:, None])]

    def languages_of(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's language and its share of probability; ``und`` and 0 for
        NULL and for texts without a letter."""
        words = [[w for w in bare_words(t or "") if any(map(str.isalpha, w))] for t in texts]
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        totals = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.word_odds(words), axis=0, dtype=np.float64)])
        shares = (totals[ends] - totals[ends - sizes]) / np.maximum(sizes, 1)[:, None]
        best = shares.argmax(axis=1)
        return [
            (self.languages[k], float(min(max(row[k], 0), 1))) if n else (UNKNOWN, 0.0)
            for k, row, n in zip(best, shares, sizes)
        ]


def train_languages(
    df: DataFrame, text: str = "text", language: str = "lang", documents: int = 120, runs: int = 6, seed: int = 1
) -> LanguageField:
    """A chain field fitted on a bounded sample of labelled rows.

    At most ``documents`` texts of each language are taken, in the order of a
    hash, and ``runs`` stretches of 48 words of each, spread over the whole
    text.  In half of the training sequences a stretch of another language is
    set in, which teaches the transitions.  NULL texts and languages are left
    out; without any labelled text there is nothing to learn and this raises.
    """
    text, language = F.col(text), F.col(language)
    first = Window.partitionBy("language").orderBy("order", "text")
    sample = (
        df.where(text.isNotNull() & language.isNotNull())
        .select(language.alias("language"), text.alias("text"), F.xxhash64(text).alias("order"))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= documents)
        .orderBy("language", "place")
        .collect()
    )
    languages = sorted({row.language for row in sample})
    if not languages:
        raise ValueError("no labelled text to learn languages from")
    pieces = []
    for row in sample:
        words = [w for w in bare_words(row.text) if any(map(str.isalpha, w))]
        for at in sorted({int(a) for a in np.linspace(0, max(0, len(words) - 48), runs)}):
            if words:
                pieces.append((words[at : at + 48], languages.index(row.language)))
    order = np.random.default_rng(seed).permutation(len(pieces))
    rows, labels = [], []
    for n, k in enumerate(order):
        words, label = pieces[k]
        own = [label] * len(words)
        if n % 2:
            other, second = pieces[order[n - 1]]
            half = len(words) // 2
            words, own = words[:half] + other[: 48 - half], own[:half] + [second] * len(other[: 48 - half])
        rows.append(np.array([word_features(w) for w in words]))
        labels.append(np.array(own))
    lengths = np.array([len(r) for r in rows])
    field = fit_chain_field(
        in_rows(np.concatenate(rows), lengths),
        in_rows(np.concatenate(labels), lengths),
        lengths,
        _N_FEATURES,
        len(languages),
        passes=40,
    )
    return LanguageField(field, languages)


def identify_languages(df: DataFrame, model: LanguageField, text: str = "text", at_once: int = 1_000_000) -> DataFrame:
    """``df`` without its text, with ``lang_pred`` and ``score``, row by row.

    ``score`` is the language's share of probability over the text's words.
    NULL texts and texts without a letter get ``und`` and 0.  Texts are taken
    whole, about ``at_once`` characters at a time.
    """
    rest = df.drop(text, "lang_pred", "score").columns
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found, group, size = [], [], 0
            for one in batch.column(len(rest)):
                group.append(one.as_py())
                size += len(group[-1] or "")
                if size >= at_once:
                    found += model.languages_of(group)
                    group, size = [], 0
            found += model.languages_of(group) if group else []
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(rest)], *columns], names=[*rest, "lang_pred", "score"])

    schema = df.select(*rest).withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return df.select(*rest, text).mapInArrow(run, schema)


def in_fold(id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold: the id's CRC-32, as text, modulo ``folds``."""
    return F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.  Without a
    labelled text among these, no language is known and all get ``und``."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    labelled = docs.where(~F.col("held_out") & F.col("text").isNotNull() & F.col("lang").isNotNull())
    if labelled.isEmpty():
        return docs.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = train_languages(labelled)
    return identify_languages(docs.select("doc_id", "held_out", "text"), model)
