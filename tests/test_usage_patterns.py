"""Warehouse load, unusual costs and statement patterns, by hand-made rows."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.functions.statements import statement_pattern
from martkit.operators.anomalies import unusual_days
from martkit.operators.metering import load_by_hour
from martkit.plans import monitoring


def test_load_by_hour(spark):
    at = lambda hour, minute=0, second=0: dt.datetime(2024, 1, 1, hour, minute, second)
    rows = [
        (1, at(1), at(1, 10)), (1, at(1, 10), at(1, 20)),  # one starts as the other ends
        (1, at(1, 15), at(3)), (1, at(2, 30), at(2, 30, 1)),
        (1, at(5), at(5)), (1, at(6), at(5)), (None, at(1), at(2)), (2, at(1, 59, 59), at(2)), (1, at(7), None),
    ]
    df = spark.createDataFrame(rows, "warehouse_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    got = {(r.warehouse_id, r.hour.hour): (r.queries, r.peak_queries, r.busy_seconds) for r in load_by_hour(df).collect()}
    assert got == {(1, 1): (3, 2, 3600), (1, 2): (2, 2, 3600), (2, 1): (1, 1, 1)}


def test_load_equals_counting_at_every_start(spark, data_dir):
    queries = {r.query_id: r for r in spark.read.parquet(f"{data_dir}/sf0.001/query_log.parquet").collect()}
    hour = dt.timedelta(hours=1)
    parts = defaultdict(list)
    for q in queries.values():
        if q.warehouse_id is not None and q.start_time and q.end_time and q.start_time < q.end_time:
            at = q.start_time.replace(minute=0, second=0, microsecond=0)
            while at < q.end_time:
                parts[q.warehouse_id, at].append((max(at, q.start_time), min(at + hour, q.end_time)))
                at += hour
    peaks = {k: (len(v), max(sum(a <= t < b for a, b in v) for t, _ in v)) for k, v in parts.items()}
    got = monitoring.warehouse_load(spark, f"{data_dir}/sf0.001").collect()
    assert {(r.warehouse_id, r.hour): (r.queries, r.peak_queries) for r in got} == peaks
    assert all(0 < r.busy_seconds <= 3600 for r in got)


def test_unusual_days(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    costs = {("a", n): 10.0 + n % 3 for n in range(30)} | {("a", 30): 16.5, ("a", 31): 15.0, ("a", 70): 900.0}
    costs |= {(None, n): 1.0 for n in range(14)} | {(None, 14): 1.5, ("b", 0): 1.0, ("b", 13): 99.0}
    df = spark.createDataFrame([(s, day(n), c) for (s, n), c in costs.items()], "series string, day date, cost double")
    expected = {}
    for (s, n), cost in costs.items():
        before = [costs[s, k] for k in range(n - 28, n) if (s, k) in costs]
        if len(before) >= 14:
            usual = statistics.median(before)
            limit = usual + 5 * statistics.median(abs(c - usual) for c in before)
            if cost > limit + 0.000001:
                expected[s, day(n)] = (len(before), usual, limit)
    got = {(r.series, r.day): (r.compared_days, r.usual, r.alert_above) for r in unusual_days(df, ["series"], "day", "cost").collect()}
    assert got == expected and set(got) == {("a", day(30)), (None, day(14))}


@pytest.mark.parametrize(
    "text, pattern",
    [
        ("WHERE c1 IN (1, 'b') -- x", "where c1 in (?)"),
        ("SELECT 'it''s', \"My  Col, 1\",\n 2.5e3 FROM T1 /* a 'b */ WHERE x=-7", 'select ?, "My  Col, 1", ? from t1 where x=-?'),
        ("select a/b - c -- end\nfrom t", "select a/b - c from t"),
        ("values (1,2 , 3), ('a', 'b')", "values (?), (?)"),
        ("select 'open -- text", "select ?"),
        ('select "Open /* 1', 'select "Open /* 1'),
        ("select 1 /* open", "select ?"),
        ("É1 x.2 3x", "É1 x.2 ?"),
        ("", ""),
        (None, None),
    ],
)
def test_statement_pattern(spark, text, pattern):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(statement_pattern(F.col("text"))).first()[0] == pattern


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reports_keep_their_sums(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    log = spark.read.parquet(f"{folder}/query_log.parquet")
    patterns = monitoring.query_patterns(spark, folder)
    assert patterns.agg(F.sum("queries")).first()[0] == log.select("query_id").distinct().count()
    assert patterns.count() == patterns.select("pattern").distinct().count()
    assert all(r.cost > r.alert_above and r.compared_days >= 14 for r in monitoring.spend_anomalies(spark, folder).collect())
