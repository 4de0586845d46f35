"""Known answers on the hand-built edge tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martkit.plans import metrics, quality, reports, retail
from tests.fixtures import edge_tables, write_tables


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), edge_tables())


@pytest.fixture(scope="module")
def edge_repeat_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge_repeat")), edge_tables(repeat_item=True))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_product_flags_are_false_for_null_type(spark, edge_dir):
    p = by_key(retail.stg_products(spark, edge_dir), "product_id")
    assert p["Z"]["is_food_item"] is False and p["Z"]["is_drink_item"] is False
    assert p["A"]["is_food_item"] is True and p["B"]["is_drink_item"] is True


def test_product_supply_costs_take_latest_version(spark, edge_dir):
    c = by_key(retail.product_supply_costs(spark, edge_dir), "product_id")
    assert c["A"]["total_supply_cost"] == Decimal("2.00")
    assert c["B"]["total_supply_cost"] == Decimal("5.00")


def test_dim_products_profit_and_margin(spark, edge_dir):
    d = by_key(retail.dim_products(spark, edge_dir), "product_id")
    expected = {
        "A": (Decimal("8.00"), 80.0), "B": (Decimal("-1.00"), -25.0), "Z": (Decimal("0.00"), 0.0),
        "N": (None, 0.0), "F": (Decimal("2.00"), 100.0),
    }
    for k, (profit, margin) in expected.items():
        assert d[k]["profit_per_unit"] == profit
        assert d[k]["profit_margin_percent"] == pytest.approx(margin)


def test_item_fact_drops_orphans_and_keeps_unknown_customer(spark, edge_dir):
    rows = by_key(retail.fct_order_items(spark, edge_dir), "order_item_id")
    assert set(rows) == {"i1", "i2", "i3", "i4"}
    assert rows["i4"]["customer_sk"] is None
    assert rows["i1"]["customer_sk"] is not None


def test_item_fact_values(spark, edge_dir):
    rows = by_key(retail.fct_order_items(spark, edge_dir).drop("customer_sk", "location_sk", "product_sk"), "order_item_id")
    first, second = dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 8)
    d = Decimal
    expected = {
        "i1": ("o1", "A", "c1", first, "jam jaffle", "jaffle", d("10.00"), d("2.00"), d("8.00"), 80.0),
        "i2": ("o1", "A", "c1", first, "jam jaffle", "jaffle", d("10.00"), d("2.00"), d("8.00"), 80.0),
        "i3": ("o1", "B", "c1", first, "flat white", "beverage", d("4.00"), d("5.00"), d("-1.00"), -25.0),
        "i4": ("o2", "Z", "cX", second, "mystery", None, d("0.00"), d("0.00"), d("0.00"), 0.0),
    }
    names = ("order_id", "product_id", "customer_id", "order_date", "product_name", "product_type")
    names += ("unit_price", "unit_supply_cost", "profit_per_item", "profit_margin_percent")
    assert {k: tuple(r[n] for n in names) for k, r in rows.items()} == expected
    assert all(r["revenue_per_item"] == r["unit_price"] and r["cost_per_item"] == r["unit_supply_cost"] for r in rows.values())
    assert {r["location_id"] for r in rows.values()} == {"l1"}


def test_facts_keep_every_version_of_an_order(spark, tmp_path):
    tables = edge_tables()
    tables["raw_orders"].append(("o1", "l1", "c1", 2400, 100, 2500, dt.datetime(2024, 1, 7, 10)))  # re-sent
    folder = write_tables(spark, str(tmp_path), tables)
    assert retail.fct_order_items(spark, folder).where("order_id = 'o1'").count() == 6
    got = retail.fct_orders(spark, folder).where("order_id = 'o1'").collect()
    d = Decimal
    assert {(r.order_total_revenue, r.order_tax, r.item_count, r.calculated_revenue, r.total_profit) for r in got} == {
        (d("25.44"), d("1.44"), 3, d("48.00"), d("30.00")),
        (d("25.00"), d("1.00"), 3, d("48.00"), d("30.00")),
    }


def test_order_fact(spark, edge_dir):
    o = by_key(retail.fct_orders(spark, edge_dir), "order_id")
    assert set(o) == {"o1", "o2"}
    assert o["o1"]["item_count"] == 3
    assert o["o1"]["calculated_revenue"] == Decimal("24.00")
    assert o["o1"]["total_supply_cost"] == Decimal("9.00")
    assert o["o1"]["total_profit"] == Decimal("15.00")
    assert o["o1"]["profit_margin_percent"] == pytest.approx(62.5)
    assert o["o1"]["avg_item_profit_margin_percent"] == pytest.approx(45.0)
    assert o["o2"]["item_count"] == 1
    assert o["o2"]["calculated_revenue"] == Decimal("0.00")
    assert o["o2"]["profit_margin_percent"] == 0.0


def test_repeated_item_counts_once_but_sums_twice(spark, edge_repeat_dir):
    o = by_key(retail.fct_orders(spark, edge_repeat_dir), "order_id")
    assert o["o1"]["item_count"] == 3
    assert o["o1"]["calculated_revenue"] == Decimal("34.00")
    dup = quality.duplicate_keys(spark, edge_repeat_dir).where("model = 'stg_order_items'").collect()
    assert [(r.key_value, r.occurrences) for r in dup] == [("i1", 2)]


def test_order_counts_and_mean_margin(spark, edge_dir):
    staged = metrics.order_count_and_sales(spark, edge_dir).collect()
    assert sum(r.total_order_count for r in staged) == 3
    fact = metrics.order_metrics_by_store_month(spark, edge_dir).collect()
    assert len(fact) == 1
    assert fact[0].total_orders == 2
    assert fact[0].avg_profit_margin == pytest.approx(31.25)


def test_week_grain_starts_on_monday(spark, edge_dir):
    weeks = {
        r.period_start: r.orders
        for r in metrics.revenue_by_time_grain(spark, edge_dir).where("grain = 'WEEK'").collect()
    }
    assert weeks == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 8): 1}


def test_order_revenue_by_type_counts_each_order_once(spark, edge_dir):
    r = {row.product_type: row.total_revenue for row in reports.order_revenue_by_product_type(spark, edge_dir).collect()}
    assert r == {"jaffle": Decimal("25.44"), "beverage": Decimal("25.44"), None: Decimal("0.00")}


def test_metric_query_is_fanout_safe(spark, edge_dir):
    rows = metrics.metric_query_example(spark, edge_dir).collect()
    per_type = {}
    for r in rows:
        per_type[r.product_type] = per_type.get(r.product_type, Decimal(0)) + r.total_revenue
    assert per_type == {"jaffle": Decimal("25.44"), "beverage": Decimal("25.44"), None: Decimal("0.00")}


def test_orphans_on_natural_keys_only(spark, edge_dir):
    found = {(r.relationship, r.child_value) for r in quality.orphan_references(spark, edge_dir).collect()}
    assert found == {
        ("stg_order_items.order_id -> stg_orders.order_id", "oX"),
        ("stg_order_items.product_id -> stg_products.product_id", "X"),
        ("stg_orders.customer_id -> stg_customers.customer_id", "cX"),
    }


def test_expression_and_reconciliation_checks(spark, edge_dir):
    assert [r.order_id for r in quality.order_total_mismatch(spark, edge_dir).collect()] == ["o3"]
    assert quality.revenue_reconciliation(spark, edge_dir).count() == 0


def test_orders_without_items(spark, edge_dir):
    rows = by_key(reports.orders_without_items(spark, edge_dir), "order_id")
    assert set(rows) == {"o3"}
    assert rows["o3"]["raw_item_rows"] == 0
    assert rows["o3"]["ordered_at"] == dt.datetime(2024, 1, 9)


def test_row_level_check_operators(spark, edge_dir):
    from pyspark.sql import functions as F

    from martkit.operators import checks
    from martkit.plans.models import StarSchema

    s = StarSchema(spark, edge_dir)
    assert checks.check_not_null(s.fct_order_items, "customer_sk").select("order_item_id").collect()[0][0] == "i4"
    bad = checks.check_expression(s.stg_orders, F.expr("order_total - tax_paid = subtotal"))
    assert [r.order_id for r in bad.collect()] == ["o3"]
    against_total = checks.reconcile_revenue(s.fct_orders, "order_total_revenue")
    assert [(r.order_id, r.difference) for r in against_total.collect()] == [("o1", Decimal("-1.44"))]
    assert checks.reconcile_revenue(s.fct_orders, "order_total_revenue", tolerance="1.50").count() == 0
