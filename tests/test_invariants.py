"""Laws the outputs must obey whatever the data."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.operators.relational import type2_periods
from martkit.plans import metrics, monitoring, retail
from martkit.plans.models import StarSchema
from tests.oracle_compare import assert_same_rows


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in StarSchema(spark, odd_dir).fct_orders.collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [tuple(r) for r in StarSchema(spark, odd_dir).fct_orders.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_item_and_order_profit_agree_for_single_version_orders(spark, sf_small):
    s = StarSchema(spark, sf_small)
    versions = s.stg_orders.groupBy("order_id").agg(
        F.count_distinct("order_total", "subtotal", "tax_paid", "customer_id", "location_id", "ordered_at").alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    single = versions.where("v = 1 AND n = 1").select("order_id")
    items = s.fct_order_items.join(single, "order_id").agg(F.sum("profit_per_item")).first()[0]
    orders = s.fct_orders.join(single, "order_id").agg(F.sum("total_profit")).first()[0]
    assert items == orders


def _periods_ok(df, keys):
    w = df.orderBy(*keys, "valid_from").collect()
    by_key = {}
    for r in w:
        by_key.setdefault(tuple(r[k] for k in keys), []).append(r)
    for rows in by_key.values():
        assert sum(1 for r in rows if r.is_current) == 1
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from and a.valid_from < a.valid_to
        assert rows[-1].valid_to is None and rows[-1].is_current


def test_type2_histories_never_overlap(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        _periods_ok(monitoring.warehouse_type2_history(spark, folder), ["warehouse_id"])
        _periods_ok(retail.supply_cost_history(spark, folder), ["supply_id", "product_id"])


def test_grain_totals_are_equal(spark, odd_dir):
    rev = metrics.revenue_by_time_grain(spark, odd_dir).groupBy("grain").agg(
        F.sum("total_revenue").alias("r"), F.sum("calculated_revenue").alias("c")
    )
    assert len({(r.r, r.c) for r in rev.collect()}) == 1
    q = monitoring.tool_queries_by_time_grain(spark, odd_dir).groupBy("grain").agg(
        F.sum("queries").alias("q"), F.sum("total_elapsed_time").alias("t"), F.sum("bytes_scanned").alias("b")
    )
    assert len({(r.q, r.t, r.b) for r in q.collect()}) == 1


def _brute_force_periods(rows):
    out = []
    for key in sorted({r[0] for r in rows}):
        versions = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        starts = [v for i, v in enumerate(versions) if i == 0 or v[2] != versions[i - 1][2]]
        for i, v in enumerate(starts):
            nxt = starts[i + 1][1] if i + 1 < len(starts) else None
            out.append((key, v[2], v[1], nxt, nxt is None))
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 40), st.sampled_from(["S", "M", "L", None])),
        min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1]),
    )
)
def test_type2_periods_match_brute_force(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, base + dt.timedelta(hours=h), s) for k, h, s in rows]
    df = spark.createDataFrame(data, "k int, ts timestamp_ntz, size string")
    got = [tuple(r) for r in type2_periods(df, ["k"], "ts", ["size"]).select(
        "k", "size", "valid_from", "valid_to", "is_current").collect()]
    assert sorted(got, key=str) == sorted(_brute_force_periods(data), key=str)


def test_order_fact_formulations_agree(spark, odd_dir):
    from martkit.operators import marts

    s = StarSchema(spark, odd_dir)
    pairwise = marts.fct_orders(s.fct_order_items, s.stg_orders)
    assert_same_rows([tuple(r) for r in pairwise.collect()], [tuple(r) for r in s.fct_orders.collect()])


def test_results_do_not_depend_on_session_time_zone(spark, sf_small):
    from martkit.plans import shop_quality

    jobs = [monitoring.tool_queries_by_time_grain, shop_quality.late_order_arrivals, monitoring.query_cost_by_node]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [[tuple(r) for r in job(spark, sf_small).collect()] for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for utc, local in zip(results["UTC"], results["America/New_York"]):
        assert_same_rows(utc, local)
