from collections import Counter

import pytest
from pyspark.sql import functions as F

from martkit.llm.sharding import feistel_permutation, global_row_numbers, shuffled_shards


@pytest.mark.parametrize("total", [1, 2, 3, 7, 24, 100, 1001])
def test_permutation_hits_every_number_once(spark, total):
    got = spark.range(total).select(feistel_permutation(F.col("id"), total, 9)).collect()
    assert sorted(r[0] for r in got) == list(range(total))


def _rows(spark):
    rows = [(i, f"t{i}", None) for i in range(500)] + [(None, None, 1)] * 300 + [(7, "t7", None)]
    return spark.createDataFrame(rows, "id long, text string, shard int")


def test_shards_are_even_gapless_and_reproducible(spark):
    df = _rows(spark).drop("shard")
    got = shuffled_shards(df, 24, seed=1).collect()
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(got) == 801
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    again = shuffled_shards(df.repartition(7), 24, seed=1).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    other = shuffled_shards(df, 24, seed=2).collect()
    assert Counter(map(tuple, got)) != Counter(map(tuple, other))


def test_numbers_of_many_equal_rows_and_clashing_names(spark):
    numbered = global_row_numbers(_rows(spark), buckets=8, run=50)
    assert sorted(r.row_number for r in numbered.collect()) == list(range(801))
    assert shuffled_shards(_rows(spark), 5).columns == ["id", "text", "shard", "slot"]
    assert shuffled_shards(_rows(spark).limit(0), 5).count() == 0
