"""Benchmark questions hidden in documents, also with other numbers or names.

Texts are turned into templates: numbers, names and units become typed
placeholders, other words lose case and punctuation.  A capitalised word at the
start of a sentence may be a name or not, so it is taken both ways.  Documents and benchmark
items meet by windows of five template words.  The values behind the
placeholders must then agree: where the item has one value, a real copy has
one value too, the same or a replacement, wherever it stands, and different
values stay different.  Windows that break that rule are chance matches and
don't count.  A document may hold an
item several times with other values each time, so the rule is applied to each
occurrence by itself, and the best one counts.

Items too short for a window are compared whole, word for word, with the
sentences and lines of the documents.

Only Spark expressions and joins are used.  What is shuffled are the windows that
match; whole documents are only where more than a million of them match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.common import free_name, let, numbered, stored, table, words
from martkit.settings import at_most_rows, bounded_broadcast

UNITS = (
    "mm cm m km inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms "
    "lb lbs pound pounds oz ounce ounces ton tons ml l liter liters litre litres gallon gallons cup cups "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees celsius fahrenheit mph kmh watt watts volt volts "
    "dollar dollars cent cents euro euros usd eur"
).split()

_NAME = "<name>"
_MAYBE = "<name?>"  # capitalised, but at the start of a sentence

_EDGES = ".,;:!?\"'()[]{}«»“”’…"


def _plain(tokens: Column) -> Column:
    return F.transform(tokens, lambda word: F.lower(F.btrim(word, F.lit(_EDGES))))


def _template(tokens: Column, plain: Column) -> Column:
    def one(word: Column, i: Column) -> Column:
        starts = (i == 0) | F.get(tokens, i - 1).rlike(r"[.!?:][^\p{L}]*$")
        return (
            F.when(word.rlike("[0-9]"), "<number>")
            .when(F.get(plain, i).isin(UNITS), "<unit>")
            .when(word.rlike(r"^[^\p{L}]*\p{Lu}\p{Ll}"), F.when(starts, _MAYBE).otherwise(_NAME))
            .otherwise(F.get(plain, i))
        )

    return F.transform(tokens, one)


def _window_forms(template: Column, plain: Column, length: int) -> Column:
    """All windows of ``length`` template words in each of their forms: the hash
    ``window``, the place ``at``, and ``names``, a bit for each word that may be a
    name and is taken as one.  NULL for texts with fewer words."""
    last = F.size(template) - length
    bits = F.array(*[F.lit(1 << k) for k in range(length)])

    def form(at: Column, names: Column, hashes: list[Column]) -> Column:
        return F.struct(F.xxhash64(*hashes).alias("window"), at.alias("at"), names.alias("names"))

    def named(hashes: Column, at: Column) -> Column:
        """The forms of a window in which at least one such word is a name."""
        here = F.filter(bits, lambda bit, k: F.get(template, at + k) == _MAYBE)
        chosen = F.aggregate(here, F.array(F.lit(0)), lambda sets, bit: F.concat(sets, F.transform(sets, lambda names: names + bit)))
        word = lambda names, k: F.when(names.bitwiseAND(1 << k) != 0, F.xxhash64(F.lit(_NAME))).otherwise(F.get(hashes, at + k))
        return F.transform(
            F.filter(chosen, lambda names: names > 0),
            lambda names: form(at, names, [word(names, k) for k in range(length)]),
        )

    def forms(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), last)
        usual = F.transform(places, lambda at: form(at, F.lit(0), [F.get(hashes, at + k) for k in range(length)]))
        maybe = F.filter(F.transform(template, lambda word, i: F.when(word == _MAYBE, i)), lambda i: i.isNotNull())
        near = F.transform(maybe, lambda i: F.sequence(F.greatest(i - length + 1, F.lit(0)), F.least(i, last)))
        near = F.array_distinct(F.flatten(F.filter(near, lambda places: F.size(places) > 0)))
        return F.concat(usual, F.flatten(F.transform(near, lambda at: named(hashes, at))))

    hashes = F.transform(template, lambda word, i: F.xxhash64(F.when(word == _MAYBE, F.get(plain, i)).otherwise(word)))
    return F.when(last >= 0, let(hashes, forms))


def template_hashes(text: Column, length: int) -> Column:
    """Hashes of all windows of ``length`` template words, in each of their forms;
    texts with fewer words have none."""
    forms = lambda tokens, plain: let(_template(tokens, plain), lambda template: _window_forms(template, plain, length))
    return let(words(text), lambda tokens: let(_plain(tokens), lambda plain: forms(tokens, plain)))["window"]


def template_windows(df: DataFrame, text: str, length: int) -> DataFrame:
    """The other columns of ``df`` with one row for each form of each window: its
    hash ``window``, its place ``at``, and the ``template`` and ``plain`` words."""
    rest = [c for c in df.columns if c != text]
    tokens = df.withColumn("tokens", words(F.col(text))).withColumn("plain_words", _plain(F.col("tokens")))
    part = lambda name: F.slice(name, F.col("at") + 1, length)
    taken = F.array(*[F.col("names").bitwiseAND(1 << k) != 0 for k in range(length)])
    template = F.transform(
        part("template_words"),
        lambda word, k: F.when(word != _MAYBE, word).when(F.get(taken, k), _NAME).otherwise(F.get("plain_words", F.col("at") + k)),
    )
    return (
        tokens.withColumn("template_words", _template(F.col("tokens"), F.col("plain_words")))
        .withColumn("forms", let(F.col("template_words"), lambda template: _window_forms(template, F.col("plain_words"), length)))
        # The outer form keeps the optimizer from working out all windows once more to look for empty arrays.
        .select(*rest, "template_words", "plain_words", F.inline_outer("forms"))
        .where(F.col("window").isNotNull())
        .select(*rest, "at", "window", template.alias("template"), part("plain_words").alias("plain"))
    )


def _occurrences(shift: Column, n_words: Column) -> Column:
    """The stretches of a document in which a matched window may belong to one
    copy of the item, by how far the window is ``shift``ed against the item.

    Windows of a copy that only has other values share one shift.  Where words
    were added or left out, the shifts stay within one of two overlapping rows of
    ranges, each as wide as the item, so that neighbouring copies stay apart.
    Copies spread out further are found in the document as a whole.
    """
    half = F.floor(shift * 2 / n_words)
    kinds = {"same": shift, "even": F.floor(half / 2), "odd": F.floor((half + 1) / 2), "all": F.lit(0)}
    return F.array(*[F.struct(F.lit(kind).alias("kind"), place.cast("long").alias("place")) for kind, place in kinds.items()])


def _short_passages(text: Column, length: int) -> Column:
    """Runs of up to ``length - 1`` sentences or lines that begin with one of fewer than
    ``length`` words, without case and the punctuation around words."""
    parts = F.split(text, r"(?<=[.!?:]\p{P}{0,2})\s+|\n")
    plain = F.filter(F.transform(parts, lambda part: _plain(words(part))), lambda part: F.size(part) > 0)

    def runs(plain: Column) -> Column:
        starts = F.filter(F.transform(plain, lambda part, i: F.when(F.size(part) < length, i)), lambda i: i.isNotNull())
        run = lambda i, n: F.array_join(F.flatten(F.slice(plain, i + 1, n)), " ")
        return F.flatten(F.transform(starts, lambda i: F.array(*[run(i, n) for n in range(1, length)])))

    return F.array_distinct(let(plain, runs))


def _short_copies(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Documents ``doc`` that hold an ``item`` of fewer than ``length`` words as whole sentences or lines."""
    asked = items.select("item", F.array_join(_plain(words(F.col("text"))), " ").alias("passage")).where(F.trim("passage") != "")
    passages = texts.select("doc", F.explode_outer(_short_passages(F.col("text"), length)).alias("passage"))
    return passages.join(bounded_broadcast(asked), "passage").select("doc", "item").distinct()


def benchmark_copies(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    length: int = 5,
    least_share: float = 0.8,
) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Returns ``doc_id``, ``item_id``, ``n_windows`` (of the item), ``n_matched``
    (found with consistent values in the document's best occurrence of the item),
    ``share`` and ``same_values`` (no value was replaced there), where the share is
    at least ``least_share``.  Items of fewer than ``length`` words count as one window
    and match only word for word, as whole sentences or lines.  Items without a word and
    NULL texts never match.  Repeated items match each on its own; rows that share an
    id, NULL included, are taken as one text.
    """
    every = items.select(
        F.struct(F.col(item_id).alias("id"), F.xxhash64(text).alias("text")).alias("item"), F.col(text).alias("text")
    ).distinct()
    asked = template_windows(every, "text", length)
    totals = asked.groupBy("item").agg(F.countDistinct("at").alias("n_windows"))
    known = bounded_broadcast(asked.select("window").distinct())
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    # Few documents share a window with any item; only theirs are looked at closely.
    touched = stored(
        texts.select("doc", F.explode_outer(template_hashes(F.col("text"), length)).alias("window"))
        .join(known, "window", "left_semi")
        .select("doc")
        .distinct(),
        "benchmark-documents",
    )
    close = texts.join(bounded_broadcast(touched), texts["doc"].eqNullSafe(touched["doc"]), "left_semi")
    found = template_windows(close, "text", length).select("doc", "window", F.col("at").alias("place"), F.col("plain").alias("found"))

    pairs = F.filter(F.arrays_zip("template", "plain", "found"), lambda p: p["template"].startswith("<"))
    pairs = F.transform(pairs, lambda p: F.struct(p["plain"].alias("asked"), p["found"].alias("found")))
    occurrences = _occurrences(F.col("place") - F.col("at"), F.col("n_windows") + length - 1)
    met = (
        found.join(bounded_broadcast(asked.join(bounded_broadcast(totals), "item")), "window")
        .select("doc", "item", "n_windows", "at", pairs.alias("pairs"), F.explode(occurrences).alias("occurrence"))
        .distinct()
    )
    # For each value of the item, an occurrence's value is the one that most of its windows give,
    # and the other way round, so that two values of the item never become one.
    one = ["doc", "item", "n_windows", "occurrence"]
    value = met.select(*one, "at", "pairs", F.explode_outer("pairs").alias("pair")).select(*one, "at", "pairs", "pair.*")
    votes = value.withColumn("votes", F.count("*").over(Window.partitionBy(*one, "asked", "found")))
    top = F.max(F.struct("votes", "found")).over(Window.partitionBy(*one, "asked"))
    source = F.max(F.struct("votes", "asked")).over(Window.partitionBy(*one, "found"))
    agreed = (
        votes.withColumn("agrees", F.col("found").eqNullSafe(top["found"]) & F.col("asked").eqNullSafe(source["asked"]))
        .groupBy(*one, "at", "pairs")
        .agg(F.min("agrees").alias("agrees"), F.min(F.col("asked").eqNullSafe(F.col("found"))).alias("same"))
        .where("agrees")
    )
    matched = agreed.groupBy(*one).agg(F.countDistinct("at").alias("n_matched"), F.min("same").alias("same_values"))
    copies = (
        matched.groupBy("doc", "item", "n_windows")
        .agg(F.max(F.struct("n_matched", "same_values")).alias("best"))
        .select("doc", "item", "n_windows", "best.*")
        .withColumn("share", F.col("n_matched") / F.col("n_windows"))
        .where(F.col("share") >= least_share)
    )
    short = every.where(F.size(words(F.col("text"))).between(1, length - 1))
    if not at_most_rows(short, 0):
        one_window = {"n_windows": F.lit(1).cast("long"), "n_matched": F.lit(1).cast("long"), "share": F.lit(1.0), "same_values": F.lit(True)}
        copies = copies.unionByName(_short_copies(texts, short, length).withColumns(one_window))
    return copies.select(
        F.col("doc").alias(doc_id),
        F.col("item.id").alias(item_id),
        "n_windows",
        "n_matched",
        "share",
        "same_values",
    )


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` less those that hold a benchmark item, by row, whatever their ids."""
    row = free_name(docs.columns, "row")
    rows = numbered(docs, row)
    copies = benchmark_copies(rows, items, doc_id=row, text=text).select(row).distinct()
    return rows.join(copies, row, "left_anti").drop(row)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark table."""
    return benchmark_copies(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
