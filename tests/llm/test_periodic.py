import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.periodic import find_runs, runs_of, runs_of_texts


def _by_hand(words, least=6, times=4):
    """Runs by trying every period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i + q - start
                if length >= max(least, times * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 9)), max_size=6), max_size=4))
def test_runs_equal_those_found_by_trying_every_period(parts):
    texts = [[w for part, n in text for w in part * n] for text in parts]
    assert [runs_of(np.array(t, np.int64)) for t in texts] == [_by_hand(t) for t in texts]
    assert runs_of_texts(texts) == [_by_hand(t) for t in texts]
    assert runs_of_texts(texts, 4, 2) == [_by_hand(t, 4, 2) for t in texts]


def test_long_run_inside_a_long_text():
    text = [*range(50_000), *([1, 2, 3] * 40_000), 1, 2, 7, *([9] * 100_000)]
    assert runs_of_texts([[5], text, []]) == [[], [(50_000, 120_002, 3), (170_003, 100_000, 1)], []]


def test_texts_with_odd_rows(spark):
    rows = [
        (1, "a b a b a b a b a b c", "x"),
        (2, None, None),
        (3, "", "y"),
        (4, " no  run\there\u00a0 ", None),
        (None, "go\tgo\ngo go  go go", "z"),
        (None, "go\tgo\ngo go  go go", "z"),
        (5, "p q q q q q q p q q q q q q p q q q q q q p q q q q q q", None),
    ]
    df = spark.createDataFrame(rows, "id long, text string, runs string")
    got = find_runs(df).collect()
    assert find_runs(df).columns == ["id", "text", "n_words", "runs", "collapsed"]
    assert [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (11, [(0, 10, 2)], "a b c"),
        (0, [], ""),
        (0, [], ""),
        (3, [], "no run here\u00a0"),
        (6, [(0, 6, 1)], "go"),
        (6, [(0, 6, 1)], "go"),
        (28, [(0, 28, 7), (1, 6, 1), (8, 6, 1), (15, 6, 1), (22, 6, 1)], "p q"),
    ]
    assert find_runs(df.limit(0)).collect() == []
