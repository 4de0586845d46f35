"""Line-first cleaning of documents, in Spark expressions only.

Every line is judged on its own by three rules (punctuation, navigation,
boilerplate).  Lines that break one are removed, and a document that loses
too much of its text that way is rejected as a whole.  Everything is a
per-row expression: nothing is shuffled, and a very long document costs one
task its own length only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import WORD, free_name, let, table, words

SYMBOLS = r"[#*$%&|<>]"
PUNCTUATION = "#*$%&<>!?~^=_"
SEPARATORS = "|»·•›"

#: Sentences that sites put on their pages, whatever the page is about.
BOILERPLATE = (
    "enable javascript",
    "javascript is disabled",
    "cookie policy",
    "uses cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "all rights reserved",
    "click here to",
    "sign up for our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, each as a share of a line's characters.

    ``punctuation``: symbols and exclamation or question marks above this
    share fail the line, as does a line of several words without any
    lower-case letter in a script that has them.  ``navigation``: separators
    between menu or table entries above this share fail it.  A line must hold
    at least ``least_marks`` such characters to fail, so short lines are not
    judged by one mark.  ``max_lost``: a document is rejected when the failed
    lines hold more than this share of its characters.
    """

    punctuation: float = 0.08
    navigation: float = 0.04
    least_marks: int = 3
    max_lost: float = 0.3
    boilerplate: tuple[str, ...] = BOILERPLATE


def failed_line(line: Column, rules: LineRules) -> Column:
    """Whether a line breaks a rule; a line without a word breaks none."""

    def crowded(marks: str, share: float) -> Column:
        n = F.regexp_count(line, F.lit(marks))
        return (n >= rules.least_marks) & (n > share * F.length(line))

    shouting = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}\p{Lu}.*\s.*\p{Lu}\p{Lu}.*\s.*\p{Lu}\p{Lu}")
    marked = F.regexp_count(line, F.lit(f"[{SEPARATORS}{PUNCTUATION}]")) >= rules.least_marks
    return (
        (marked & (crowded(f"[{PUNCTUATION}]", rules.punctuation) | crowded(f"[{SEPARATORS}]", rules.navigation)))
        | shouting
        | let(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(b)) for b in rules.boilerplate]))
    )


def clean_lines(df: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``df`` with the columns ``clean_text`` and ``lost_share`` added.

    ``clean_text`` is the text without its failed lines (NULL stays NULL, a
    text whose lines all fail becomes empty); ``lost_share`` is the share of
    characters outside line ends that went with them, 0 for NULL and empty
    texts.  Existing columns of those names are replaced.
    """
    lines = F.split(F.col(text), "\n", -1)
    kept = free_name(df.columns, "kept_lines")
    chars = F.length(F.col(text)) - F.regexp_count(F.col(text), F.lit("\n"))
    left = F.length(F.col("clean_text")) - F.greatest(F.size(kept) - 1, F.lit(0))
    return (
        df.withColumn(kept, F.filter(lines, lambda line: ~failed_line(line, rules)))
        .withColumn("clean_text", F.array_join(F.col(kept), "\n"))
        .withColumn("lost_share", F.when(chars > 0, 1 - left / chars).otherwise(0.0))
        .drop(kept)
    )


def repeated_window_words(
    tokens: Column, width: int = 3, hashed: Callable[..., Column] = F.xxhash64
) -> Column:
    """How many of a text's words lie in a window of ``width`` words that
    occurs at least twice in the text.

    Each window becomes one long: its hash above, its position in the low
    bits, so one sort of longs brings equal windows together.  The words of
    windows with equal hashes are compared; where some differ, the windows
    that share a hash are sorted once more by their words.
    """

    zero = F.lit(0).cast("long")

    def covered(positions: Column) -> Column:
        reach = F.transform(positions, lambda p, i: F.least(F.get(positions, i + 1) - p, F.lit(width)))
        return F.aggregate(reach, zero, lambda total, n: total + n)

    def windows(tokens: Column) -> Column:
        hashes = F.transform(tokens, lambda word: hashed(word))
        joined = hashes
        for k in range(1, width):
            following = F.slice(hashes, k + 1, F.size(hashes) - k)
            joined = F.zip_with(F.slice(joined, 1, F.size(hashes) - k), following, lambda a, b: hashed(a, b))
        return joined

    def neighbours(keys: Column, equal: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
        """Places of neighbouring keys that are equal, in pairs."""
        pairs = F.zip_with(
            F.slice(keys, 1, F.size(keys) - 1),
            F.slice(keys, 2, F.size(keys) - 1),
            lambda a, b: F.when(equal(a, b), F.array(place(a), place(b))),
        )
        return F.array_compact(pairs)

    def places(pairs: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def count(tokens: Column, bits: Column) -> Column:
        packed = F.transform(
            windows(tokens), lambda window, i: F.call_function("shiftleft", window, bits).bitwiseOR(i.cast("long"))
        )
        low = lambda key: key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        same_hash = lambda a, b: F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
        word = lambda place, k: F.get(tokens, (place + k).cast("int"))

        def other_words(pair: Column) -> Column:
            return reduce(or_, [word(pair[0], k) != word(pair[1], k) for k in range(width)])

        def by_words(pairs: Column) -> Column:
            spelled = F.transform(
                places(pairs), lambda p: F.struct(F.struct(*[word(p, k) for k in range(width)]).alias("words"), p.alias("place"))
            )
            same_words = lambda a, b: a["words"] == b["words"]
            return let(F.sort_array(spelled), lambda keys: neighbours(keys, same_words, lambda key: key["place"]))

        def confirmed(pairs: Column) -> Column:
            return places(F.when(F.exists(pairs, other_words), by_words(pairs)).otherwise(pairs))

        return let(
            F.sort_array(packed),
            lambda keys: let(let(neighbours(keys, same_hash, low), confirmed), covered),
        )

    return let(
        tokens,
        lambda tokens: F.when(
            F.size(tokens) > width, let(F.length(F.bin(F.size(tokens))), lambda bits: count(tokens, bits))
        ).otherwise(zero),
    )


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with counts of its texts' words, word characters, symbols,
    repeated lines and words in repeated windows, all 0 for NULL."""
    whole = F.coalesce(F.col(text), F.lit(""))
    tokens = free_name(df.columns, "tokens")
    worded = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    return (
        df.withColumn(tokens, words(F.col(text)))
        .withColumn("n_words", F.size(tokens).cast("long"))
        .withColumn("word_chars", F.length(F.array_join(F.col(tokens), "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"))
        .withColumn(
            "n_dup_lines",
            let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        )
        .withColumn("n_repeat_words", repeated_window_words(F.col(tokens)))
        .drop(tokens)
    )


def judge_documents(df: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``df`` with text measures, the cleaned text and the verdict ``kept``.

    A document fails outright (``base_failed``) with fewer than 50 words or
    when more than half of them repeat in windows of three; otherwise it is
    kept unless cleaning removes more than ``rules.max_lost`` of it.  NULL
    and empty texts have no words and fail.  Rows are judged one by one, so
    repeated rows get equal verdicts and an empty table gives an empty one.
    """
    return (
        clean_lines(text_measures(df, text), text, rules)
        .withColumn(
            "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    return judge_documents(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
    )
