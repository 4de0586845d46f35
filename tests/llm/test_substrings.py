import numpy as np

from martkit.llm import substrings
from martkit.llm.substrings import without_repeats


def _plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return rows


def test_equals_plain_search(spark):
    rng = np.random.default_rng(3)
    words = ["über", "a", "bc", "the", "xyzzy", "ño"]
    shared = ["".join(rng.choice(words, 12)) for _ in range(6)]
    texts = [" ".join(rng.choice([*words, *shared], rng.integers(0, 25))) for _ in range(60)]
    texts += [None, "", "x" * 100, texts[3], texts[3], "short", shared[0], shared[0][:20]]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc long, text string, block int").repartition(3)
    got = without_repeats(df, "doc", length=20, buckets=3, sorted_at_once=300, block_bytes=400).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == _plain(texts, 20)


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a" * 30), (None, "b")], "doc string, text string")
    got = without_repeats(df, "doc", length=10, buckets=1).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in got) == [(1, 0, 0), (30, 30, 1)]
    assert without_repeats(df.limit(0), "doc", length=10, buckets=1).count() == 0


def test_equal_fingerprints_of_different_strings():
    same, others = np.array([7, 7, 7, 9, 7], np.uint64), np.array([1, 2, 1, 1, 3], np.uint64)
    order, new = substrings._told_apart(same, others)
    assert order[:2].tolist() in ([0, 2], [2, 0]) and new.tolist() == [True, False, True, True, True]


def test_common_strings_are_sent_once_per_block(spark):
    df = spark.createDataFrame([(i, "a" * 500) for i in range(40)], "doc long, text string").coalesce(1)
    blocks = substrings.text_blocks(df, "doc", "text", 10_000).selectExpr("*", "monotonically_increasing_id() block")
    blocks = blocks.join(substrings._repeated_marks(blocks, 20, 2), "block")
    sent = [r for bucket in range(2) for r in substrings._suffixes_of_bucket(blocks, 20, bucket, 2, 3).collect()]
    assert [len(r.prints) for r in sent] == [8, 8]
    assert {r.n_removed for r in without_repeats(df, "doc", length=20, buckets=2, block_bytes=10_000).collect()} == {500}


def test_equal_strings_have_equal_marks_and_unique_ones_single_places():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 256, 3000, dtype=np.uint8)
    data = np.concatenate([text[:1000], text[500:900], text[2000:]])
    lowest, places = substrings.marks(data, np.array([1000, 1400, len(data)]), 40)
    assert (lowest[500:861] == lowest[1000:1361]).all() and (lowest[1361:1400] == 0).all()
    values, counts = np.unique(places, return_counts=True)
    assert set(lowest[lowest > 0]) == set(values)
    assert not np.isin(values[counts > 1], lowest[:460]).any() and not np.isin(values[counts > 1], lowest[1440:]).any()


def test_passages_repeated_whole_are_settled_by_stretches(spark):
    rng = np.random.default_rng(8)
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    passage = letters(4000)
    texts = [letters(1000) + passage + letters(1000) for _ in range(2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").coalesce(1)
    blocks = substrings.text_blocks(df, "doc", "text", 5_000).selectExpr("*", "monotonically_increasing_id() block")
    blocks = blocks.join(substrings._repeated_marks(blocks, 40, 2), "block")
    sent = substrings._suffixes_of_bucket(blocks, 40, 0, 1, 1).collect()
    assert len(sent) == 2 and all(0 < len(r.prints) // 8 < 4000 // 5 for r in sent)
    assert [tuple(r)[1:] for r in sorted(without_repeats(df, "doc", length=40).collect())] == _plain(texts, 40)


def test_strings_repeated_only_within_a_short_period(spark):
    rng = np.random.default_rng(9)
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    texts = [letters(300) + letters(period) * 3 + letters(300) for period in range(14, 40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    assert [tuple(r)[1:] for r in sorted(without_repeats(df, "doc", length=40).collect())] == _plain(texts, 40)


def test_marks_are_compared_in_parts_of_similar_size(spark):
    rng = np.random.default_rng(10)
    df = spark.createDataFrame([(i, "".join(rng.choice(list("abcdefgh"), 20_000))) for i in range(4)], "doc long, text string")
    blocks = substrings.text_blocks(df, "doc", "text", 20_000).selectExpr("*", "monotonically_increasing_id() block")
    sizes = np.zeros(8, int)
    for row in substrings._repeated_marks(blocks, 200, 8).collect():
        sizes += [len(part.marks) for part in row.marks]
    assert sizes.sum() > 1000 and sizes.max() < 2 * sizes.min()
