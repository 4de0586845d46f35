"""Physical plans: no Python in the hot path, no cartesian products, filters
and projections reach the scans, and top-1 per key limits before the shuffle."""

from __future__ import annotations

import pytest

from martkit.plans import metrics, monitoring, quality, reports, retail

JOBS = [
    retail.latest_supply_costs, reports.monthly_store_performance, reports.order_revenue_by_product_type,
    metrics.metric_query_example, quality.orphan_references, monitoring.query_cost_by_node,
    monitoring.tool_queries, monitoring.daily_spend,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs_or_cartesian_products(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_one_per_key_limits_before_shuffle(spark, sf_small):
    text = plan_text(retail.latest_supply_costs(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(monitoring.tool_queries(spark, sf_small))
    assert "query_text" not in text.split("ReadSchema")[1].split("\n")[0]


def test_broadcast_only_within_the_row_bound(spark):
    from martkit.settings import bounded_broadcast

    big, small = spark.range(1000).withColumnRenamed("id", "k"), spark.range(10).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = big.join(bounded_broadcast(small, max_rows=10), "k")
        beyond = big.join(bounded_broadcast(small, max_rows=9), "k")
        proven = big.join(bounded_broadcast(small, max_rows=100, bound_by=50), "k")
        assert "BroadcastHashJoin" in plan_text(within)
        assert "BroadcastHashJoin" not in plan_text(beyond)
        assert "BroadcastHashJoin" in plan_text(proven)
        assert beyond.count() == within.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _exchanges_over(plan: str, table: str) -> int:
    """Exchanges between the root and the scan of ``table`` in a plan tree."""
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if f"{table}.parquet" in line and "FileScan" in line)
    depth = len(lines[scan]) - len(lines[scan].lstrip(" :+-"))
    count = 0
    for line in reversed(lines[:scan]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            if "Exchange" in line and "Broadcast" not in line:
                count += 1
    return count


def test_item_rows_shuffle_at_most_once(spark, sf_small):
    from martkit.plans.models import StarSchema

    before = (spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        s = StarSchema(spark, sf_small)
        assert _exchanges_over(plan_text(s.fct_order_items), "raw_items") == 1
        # The order fact reduces items per (order, item) and then per order, each
        # step combining on the map side before its exchange, and joins after that.
        assert _exchanges_over(plan_text(s.fct_orders), "raw_items") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_references_of_a_table_are_checked_in_one_pass(spark):
    from martkit.operators.checks import orphan_values

    child = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None), (None, "y")], "k string, m string")
    parent = spark.createDataFrame([("b", "x"), (None, None)], "id string, code string")
    found = orphan_values(child, {"k": (parent, "id"), "m": (parent, "code")})
    assert sorted(map(tuple, found.collect())) == [("k", "a", 2), ("m", "y", 2)]


def test_orphan_references_read_the_items_once_for_each_table(spark, tmp_path):
    rows = {
        "raw_items": "'i' id, 'o' order_id, 'p' sku",
        "raw_orders": "'o' id, 's' store_id, 'c' customer, 5 subtotal, 1 tax_paid, 6 order_total, timestamp_ntz'2024-01-01' ordered_at",
        "raw_products": "'p' sku, 'n' name, 't' type, 5 price, 'd' description",
        "raw_customers": "'c' id, 'n' name",
        "raw_stores": "'s' id, 'n' name, timestamp_ntz'2024-01-01' opened_at, 0.05 tax_rate",
        "raw_supplies": "'u' id, 'n' name, 1 cost, true perishable, 'p' sku, timestamp_ntz'2024-01-01' effective_at",
    }
    from martkit.schemas import ALL_SOURCES

    for name, columns in rows.items():
        own = spark.sql(f"SELECT {columns}")
        own.select(*[own[f.name].cast(f.dataType) for f in ALL_SOURCES[name].fields]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = quality.orphan_references(spark, str(tmp_path))
    relations = found._jdf.queryExecution().optimizedPlan().toString().split("Relation [")[1:]
    # Staged items, item fact and order fact.
    assert sum("sku" in r.split("]")[0] and "order_id" in r.split("]")[0] for r in relations) == 3
    assert found.count() == 0
