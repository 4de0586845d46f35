"""Column functions on hand-built edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions import (
    category_flag,
    cents_to_dollars,
    dollars_in_thousands,
    exact_mean,
    margin_percent,
    surrogate_key,
    time_grain,
    truncate_to_day,
)


def test_cents_to_dollars_is_exact(spark):
    df = spark.createDataFrame([(1234,), (None,), (-5,), (9007199254740993,)], "c bigint")
    got = [r[0] for r in df.select(cents_to_dollars("c")).collect()]
    assert got == [Decimal("12.34"), None, Decimal("-0.05"), Decimal("90071992547409.93")]


def test_margin_percent_guards_non_positive_revenue(spark):
    df = spark.createDataFrame(
        [(Decimal("9.79"), Decimal("11.00")), (Decimal("1.00"), Decimal("0.00")),
         (Decimal("1.00"), Decimal("-2.00")), (None, None), (Decimal("2.51"), Decimal("3.00"))],
        "p decimal(27,2), r decimal(16,2)",
    )
    got = [r[0] for r in df.select(margin_percent("p", "r")).collect()]
    assert got[0] == 89.0
    assert got[1:4] == [0.0, 0.0, 0.0]
    assert got[4] == pytest.approx(251 / 3)


def test_exact_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x decimal(16,2)")
    assert df.agg(exact_mean("x")).first()[0] is None


def test_surrogate_key_separates_tricky_inputs(spark):
    df = spark.createDataFrame(
        [("a|b", "c"), ("a", "b|c"), (None, "x"), ("N", "x"), ("", "x"), ("a|b", "c")], "x string, y string"
    )
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys[:5])) == 5
    assert keys[0] == keys[5]


def test_category_flag_never_null(spark):
    df = spark.createDataFrame([("jaffle",), (None,), ("Jaffle",), ("jaffle ",)], "t string")
    assert [r[0] for r in df.select(category_flag("t", "jaffle")).collect()] == [True, False, False, False]


def test_truncate_to_day_keeps_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
    out = df.select(truncate_to_day("ts").alias("d"))
    assert out.schema["d"].dataType.simpleString() == "timestamp_ntz"
    assert out.first()[0] == dt.datetime(2024, 3, 10)


def test_time_grains(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, 59),)], "ts timestamp_ntz")
    row = df.select(
        time_grain("ts", "WEEK").alias("w"), time_grain("ts", "QUARTER").alias("q"),
        time_grain("ts", "HOUR", "timestamp").alias("h"), time_grain("ts", "WEEK", "timestamp").alias("tw"),
    ).first()
    assert row.w == dt.date(2024, 1, 1)
    assert row.q == dt.date(2024, 1, 1)
    assert row.h == dt.datetime(2024, 1, 7, 23)
    assert row.tw == dt.datetime(2024, 1, 1)
    with pytest.raises(ValueError):
        time_grain("ts", "raw")


def test_display_format(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.89"),), (Decimal("0.00"),), (Decimal("-1500.00"),), (Decimal("5.00"),)], "v decimal(26,2)"
    )
    got = [r[0] for r in df.select(dollars_in_thousands("v")).collect()]
    assert got == ["$1,234.57 K", "$0.00 K", "$-1.50 K", "$0.01 K"]


def test_cluster_conf_sizes_partitions():
    from martkit.settings import cluster_conf

    conf = cluster_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_conf(10 << 20, 8)["spark.sql.shuffle.partitions"] == "24"


def test_tool_tag_parsing_edge_cases(spark):
    from martkit.operators.monitoring import QUERY_TAG_SCHEMA, is_tool_tag

    # Tags made up for the test: valid, padded, truncated, non-object and other-app cases.
    tags = [
        ('{"app": "dbt", "node_name": "a"}', True),
        ('\n\t {"app": "dbt"}', True),
        ('{"app": "dbt", "node_name": "a', False),
        ('[{"app": "dbt"}]', False),
        ('"dbt"', False),
        ('{"app": "notebook"}', False),
        ('{"app": 5}', False),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in tags], "tag string")
    raw = F.col("tag")
    parsed = F.when(raw.rlike(r"^\s*\{"), F.from_json(raw, QUERY_TAG_SCHEMA))
    got = [bool(r[0]) for r in df.select(F.coalesce(is_tool_tag(parsed), F.lit(False))).collect()]
    assert got == [keep for _, keep in tags]
