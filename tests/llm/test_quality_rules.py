import re

import pytest
from pyspark.sql import functions as F

from martkit.llm import quality_rules
from martkit.llm.common import WORD, words

PROSE = """The old lighthouse stood on a narrow strip of rock, and nobody had climbed its stairs in years.
When Clara finally pushed the door open, dust fell from every beam like slow grey rain.
She found a chair, two broken lamps and a book whose pages smelled of salt.
Outside, gulls were arguing about something that only they could understand.
Later that evening she wrote down what she had seen, line by line, before it faded."""


def _plain(text):
    text = text or ""
    tokens = re.findall(WORD, text)
    places = {}
    for i in range(len(tokens) - 2):
        places.setdefault(tuple(tokens[i : i + 3]), []).append(i)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}),
    )


def test_measures_equal_plain_counting(spark, sf_small):
    odd = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x " * 5000, "é|é\n\n é|é\n", "a\x0bb c d e", PROSE]
    rows = [(i, t, "old") for i, t in enumerate(odd)]
    df = spark.createDataFrame(rows, "id long, text string, n_words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.id: tuple(r[n] for n in names) for r in quality_rules.text_measures(df).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(odd)}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert all(tuple(r[n] for n in names) == _plain(r.text) for r in quality_rules.text_measures(docs).collect())


def test_repeats_are_exact_when_hashes_meet(spark):
    texts = [PROSE, "a b c d a b c e b c d", "a b a b a b", "x y z " * 40, "a b c d", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    for hashed in [lambda *parts: F.lit(0).cast("long"), lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(3))]:
        counts = quality_rules.repeated_window_words(words(F.col("text")), hashed=hashed)
        got = {r.id: r.n for r in df.select("id", counts.alias("n")).collect()}
        assert got == {i: _plain(t)[-1] for i, t in enumerate(texts)}


@pytest.mark.parametrize(
    "line, fails",
    [
        ("Home | News | Sport | Weather | Contact", True),
        ("BUY NOW THE VERY BEST OFFER", True),
        ("so*** many%%% marks&&& here###", True),
        ("This site uses cookies to serve you.", True),
        ("A plain sentence, with commas; and more.", False),
        ("Really? Yes!", False),
        ("NASA and ESA", False),
        ("数学 很 好", False),
        ("", False),
    ],
)
def test_line_rules(spark, line, fails):
    got = quality_rules.clean_lines(spark.createDataFrame([(f"{PROSE}\n{line}",)], "text string")).first()
    assert (got.clean_text == PROSE) == fails
    assert (got.lost_share > 0) == fails


def test_verdicts(spark):
    menu = "\n".join("Home | News | Sport | Weather | Contact" for _ in range(30))
    texts = [PROSE, f"{PROSE}\n{menu}", "too short", None, "", "again and again " * 60]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    kept = {r.id: r.kept for r in quality_rules.judge_documents(df).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False}
    assert quality_rules.judge_documents(df.limit(0)).count() == 0
