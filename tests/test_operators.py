"""Custom operators against brute-force Python versions on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.operators import marts
from martkit.operators.arrivals import late_rows
from martkit.operators.comparison import compare_tables
from martkit.operators.relational import asof_join

BASE = dt.datetime(2024, 1, 1)


def _brute_asof(left, right):
    out = []
    for lid, key, t in left:
        candidates = [r for r in right if r[0] == key and key is not None and r[1] <= t]
        best = max(candidates, key=lambda r: r[1]) if candidates else None
        out.append((lid, best[2] if best else None))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None)
@given(
    left=st.lists(
        st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 96 * 4)), min_size=1, max_size=30
    ),
    right=st.lists(
        st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 96 * 4), st.sampled_from(["S", "M", None])),
        min_size=0, max_size=15, unique_by=lambda r: (r[0], r[1]),
    ),
)
def test_asof_join_matches_brute_force(spark, left, right):
    # Times in quarter hours over four days, so intervals cross day boundaries.
    lrows = [(i, k, BASE + dt.timedelta(minutes=15 * q)) for i, (k, q) in enumerate(left)]
    rrows = [(k, BASE + dt.timedelta(minutes=15 * q), v) for k, q, v in right]
    ldf = spark.createDataFrame(lrows, "id int, k int, t timestamp_ntz")
    rdf = spark.createDataFrame(rrows, "k int, s timestamp_ntz, v string")
    got = sorted([(r.id, r.v) for r in asof_join(ldf, rdf, "k", "t", "s", ["v"]).collect()], key=str)
    assert got == _brute_asof(lrows, rrows)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40))
def test_late_rows_matches_brute_force(spark, hours):
    rows = [("f", i, BASE + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "_file string, _row long, t timestamp_ntz")
    got = sorted((r._row, r.latest_before) for r in late_rows(df, "t", block_rows=3).collect())
    expected = []
    for i, (_, _, t) in enumerate(rows):
        before = [r[2] for r in rows[:i]]
        if before and t < max(before):
            expected.append((i, max(before)))
    assert got == expected


def test_query_tags_count_only_as_one_whole_json_object(spark):
    from martkit.operators.monitoring import TOOL_APP, tool_queries
    from martkit.schemas import QUERY_LOG

    good = f'{{"app": "{TOOL_APP}", "node_name": "orders"}}'
    tags = [good, f" {good} ", good[:-1], good + " x", f"{good},{good}", good.replace('"', "'"), "word", "", None, f"[{good}]"]
    log = spark.createDataFrame([(str(i), t) for i, t in enumerate(tags)], "query_id string, query_tag string")
    for f in QUERY_LOG:
        if f.name not in log.columns:
            log = log.selectExpr("*", f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}")
    assert {r.query_id for r in tool_queries(log).collect()} == {"0", "1"}


def test_all_kinds_of_checks_count_their_failures_in_one_read(spark, tmp_path):
    from martkit.operators.checks import Check, run_checks

    rows = [(1, 1, 5), (1, 2, 5), (2, None, 9), (None, 3, 5), (None, 7, 5), (4, 7, None)]
    spark.createDataFrame(rows, "id int, parent int, amount int").write.parquet(str(tmp_path / "child"))
    models = {"child": spark.read.parquet(str(tmp_path / "child")), "parent": spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")}
    checks = [
        Check("child", "id", "unique"),
        Check("child", "id", "not_null"),
        Check("child", "parent", "not_null", False),
        Check("child", "parent", "relationships", True, "parent", "id"),
    ]
    found = run_checks(models, checks)
    assert {(r.column, r.check): r.failures for r in found.collect()} == {
        ("id", "unique"): 1, ("id", "not_null"): 2, ("parent", "not_null"): 1, ("parent", "relationships"): 3,
    }
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1


def test_order_fact_shuffles_items_and_orders_once(spark):
    columns = "customer_sk string, location_sk string, order_item_id string, order_id string, customer_id string, " \
        "location_id string, order_date timestamp_ntz, revenue_per_item decimal(16,2), cost_per_item decimal(26,2), " \
        "profit_per_item decimal(27,2), profit_margin_percent double"
    items = spark.createDataFrame([], columns)
    amounts = "order_id string, order_total decimal(16,2), subtotal decimal(16,2), tax_paid decimal(16,2)"
    fact = marts.fct_orders(items, spark.createDataFrame([], amounts)).hint("merge")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_comparison_shuffles_a_key_for_each_row(spark):
    left = spark.createDataFrame([("a", None, 0.0), ("a", None, 0.0), ("b", "", 1.0)], "x string, y string, z double")
    right = spark.createDataFrame([("a", None, -0.0), ("b", None, 1.0)], left.schema)
    diff = compare_tables(left, right)
    assert tuple(diff.first()) == (3, 2, 2, 1)
    exchange = next(x for x in diff._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashp" in x)
    assert exchange.count("#") <= 2  # one grouping column, and the plan's own number


def test_checks_shuffle_the_values_of_a_model_once(spark):
    from martkit.operators.checks import Check, run_checks

    ids = spark.range(40).selectExpr("cast(id % 30 AS string) AS id", "cast(id AS string) AS parent")
    models = {"child": ids, "parent": spark.range(35).selectExpr("cast(id AS string) AS id")}
    checks = [Check("child", "id", "unique"), Check("child", "parent", "relationships", True, "parent", "id")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = run_checks(models, checks)
        plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
        assert sum("Exchange" in line and "value" in line for line in plan) == 1
        assert {r.check: r.failures for r in found.collect()} == {"unique": 10, "relationships": 5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
