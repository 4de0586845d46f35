from collections import defaultdict

import pytest

from martkit.llm.mixing import mix_sources, mixed_documents


def _targets(sizes: dict, weights: list, share: float, epochs: int) -> dict:
    """Targets by filling sources up one after another."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] >= epochs * sizes[s]}
        for s in above or open_:
            target[s] = epochs * sizes[s] if above else level * weight[s]
            left -= target[s] if above else 0
        open_ -= above or open_
    return target


def _check(rows, weights, share, epochs):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= epochs * r.size and (r.position is None) == (r.taken == 0)
    for s, target in _targets(sizes, weights, share, epochs).items():
        assert all(r.target == pytest.approx(target) for r in rows if r.source == s)
        assert {r.source_size for r in rows if r.source == s} == {sizes[s]}
        assert abs(taken[s] - target) <= 1


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0, 1.5, 2.0])
def test_sources_reach_their_targets(spark, share):
    # made up: a hot source, a tiny one, a NULL name, repeated rows and documents without words
    rows = [(i, "big", 1 + i % 90) for i in range(900)] + [(i, "a", 5) for i in range(40)]
    rows += [(None, None, 7)] * 30 + [(5, "Z", None), (6, "Z", 0), (7, "é", 4000), (7, "é", 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(docs, [5, 2, 1], share, 2, seed=1).collect()
    assert len(got) == len(rows)
    _check(got, [5, 2, 1], share, 2)
    again = mix_sources(docs.repartition(5), [5, 2, 1], share, 2, seed=1).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_every_stretch_of_the_mix_has_the_sources_in_proportion(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(2000)], "doc_id long, source string, size long")
    got = mix_sources(docs, [3, 1], 0.5, 1).where("taken > 0").orderBy("position").collect()
    assert [r.position for r in got][:3] == [0, 10, 20]
    for start in range(0, 1000, 100):
        assert abs(sum(r.source == "a" for r in got[start : start + 100]) - 75) <= 2


def test_all_documents_and_empty_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = mixed_documents(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        _check(rows, [5, 2, 1], 1.5, 2)
    empty = spark.createDataFrame([], "doc_id long, source string, size long, taken long")
    assert mix_sources(empty, [1]).collect() == []
    with pytest.raises(ValueError):
        mix_sources(empty, [1], share=3, epochs=2)
