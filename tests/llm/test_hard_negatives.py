import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import hard_negatives as hn


def _by_hand(rows, step, positives=5, negatives=10):
    """Every row against every other."""
    ok = [(i, y, [int(np.floor(256 * x)) for x in v]) for i, y, v in rows if None not in (i, y, v) and None not in v and np.isfinite(v).all()]
    found = []
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for a in ok:
        if a[0] % step:
            continue
        rank = lambda same: sorted((-score(a, b), b[0]) for b in ok if b[0] != a[0] and (b[1] == a[1]) == same)
        others = rank(False)
        for p, positive in rank(True)[:positives]:
            fits = [(s, i) for s, i in others if 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            found += [(a[0], positive, k, i, -p, -s) for k, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def test_curve_visits_neighbours_in_turn():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    key = hn.hilbert_key(grid, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(1) == 1).all()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [(i, int(i % 12 % 5), (centres[i % 12] + rng.normal(size=6) / 9).tolist()) for i in range(900)]
    rows += [(2000 + i, 1, rows[7][2]) for i in range(300)]  # many copies of one vector
    rows += [(3000, None, [1.0] * 6), (3010, 2, None), (3020, 2, [1.0, None] * 3), (3030, 2, [float("nan")] * 6)]
    return rows + [(3040, 2, [float("inf")] * 6), (None, 2, [1.0] * 6), (3050, 2, [0.5, 2.0]), (3060, 2, [])]


def test_results_equal_a_search_of_all_pairs(spark, vectors, monkeypatch):
    df = spark.createDataFrame(vectors, "id long, label int, vector array<double>").withColumn("rank", F.lit("x"))
    expected = _by_hand(vectors, 10)
    assert len(expected) > 1000
    assert sorted(map(tuple, hn.hard_negatives(df, F.col("id") % 10 == 0).collect())) == expected
    # the same from many small parts and blocks
    along = hn.along_curve
    monkeypatch.setattr(hn, "along_curve", lambda rows: along(rows, part_rows=40))
    monkeypatch.setattr(hn, "TOGETHER", 3)
    assert sorted(map(tuple, hn.hard_negatives(df, F.col("id") % 10 == 0).collect())) == expected


def test_zones_leave_out_blocks_of_far_vectors(spark, vectors):
    rows = [r for r in vectors if r[0] is not None and r[0] < 900]
    df = spark.createDataFrame(rows, "id long, label long, vector array<double>")
    candidates = hn.along_curve(df, part_rows=80)
    zones = hn.block_zones(candidates)
    anchors = candidates.where("id = 3").withColumns({"group": F.col("part"), "windows": F.expr("array(4D, double('inf'))")})
    needed = {r.block for r in hn.needed_blocks(anchors, zones).collect()}
    vector = np.array(rows[3][2])
    holding = {r.block for r in candidates.collect() if vector @ np.array(r.vector) >= 4}
    assert holding <= needed and len(needed) < len(zones) / 2


def test_no_rows_and_no_partners(spark):
    schema = "id long, label int, vector array<float>"
    assert hn.hard_negatives(spark.createDataFrame([], schema), F.col("id") > 0).collect() == []
    alone = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], schema)
    assert hn.hard_negatives(alone, F.col("id") > 0).collect() == []
