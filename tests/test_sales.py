"""Repaired sales, costs on the day of sale, stale products and forecasts by hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martkit.plans import sales
from tests.fixtures import edge_tables, write_tables

D = dt.datetime


def _tables():
    tables = edge_tables()
    tables["raw_products"] += [("c", "tea", "beverage", 300, None), ("C", "chai", "beverage", 500, None), ("D ", "rye", None, 100, None)]
    tables["raw_orders"] += [("o1", "l2", "c9", 1, 0, 1, D(2024, 1, 7, 23, 59, 58)), ("o9", "l2", None, 1, 0, 5, D(2023, 3, 31, 8)),
                             ("o9", "l1", "c1", 1, 0, 5, D(2023, 3, 31, 8)), ("o9", "l1", "c1", 1, 0, 4, D(2023, 3, 31, 8))]
    tables["raw_items"] += [("i1", "o1", "A"), ("j1", "o9", " a"), ("j2", "o9", None), ("j3", "o9", "C"), ("j4", "o9", " c "), ("j5", "oX", None), ("j6", "o9", "d")]
    return tables


def test_every_reason_to_reject_a_sale(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), _tables())
    rows = {r.order_item_id: tuple(r)[1:] for r in sales.clean_sales(spark, folder, "dev").collect()}
    o1, o9 = ("o1", "c1", "l1", D(2024, 1, 7, 23, 59, 59)), ("o9", "c1", "l1", D(2023, 3, 31, 8))
    assert len(rows) == 12
    assert rows["i1"] == (*o1, "A", Decimal("10.00"), None)
    assert rows["i5"] == (*o1, None, None, "unknown_product")
    assert rows["i6"] == ("oX", None, None, None, "A", Decimal("10.00"), "unknown_order")
    assert rows["j1"] == (*o9, "A", Decimal("10.00"), None)
    assert rows["j2"] == (*o9, None, None, "no_product")
    assert rows["j3"] == (*o9, "C", Decimal("5.00"), None)
    assert rows["j4"] == (*o9, None, None, "ambiguous_product")
    assert rows["j5"] == ("oX", None, None, None, None, None, "unknown_order")
    assert rows["j6"] == (*o9, "D ", Decimal("1.00"), None)
    other = spark.newSession()
    assert {r[0] for r in other.table("dev_audit.rejected_sales").select("order_item_id").collect()} == {"i5", "i6", "j2", "j4", "j5"}
    assert other.table("dev_silver.clean_sales").count() == 7


def test_margins_use_the_costs_of_the_day_of_sale(spark, tmp_path):
    tables = edge_tables(repeat_item=True)
    # The first supply of A costs 3.00 until June 2023 and 1.50 since; the other one 0.50.
    tables["raw_orders"] += [("p1", "l1", "c1", 1, 0, 1, D(2023, 5, 31, 9)), ("p2", "l1", "c1", 1, 0, 1, D(2023, 6, 1)), ("p3", "l1", "c1", 1, 0, 1, D(2022, 1, 1))]
    tables["raw_items"] += [("k1", "p1", "A"), ("k2", "p1", "A"), ("k3", "p2", "A"), ("k4", "p3", "N")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in sales.sale_time_margins(spark, write_tables(spark, str(tmp_path), tables)).collect()}
    money = Decimal
    assert got["A", dt.date(2023, 5, 1)] == (2, money("20.00"), money("4.00"), money("7.00"), 80.0, 65.0)
    assert got["A", dt.date(2023, 6, 1)] == (1, money("10.00"), money("2.00"), money("2.00"), 80.0, 80.0)
    assert got["A", dt.date(2024, 1, 1)] == (3, money("30.00"), money("6.00"), money("6.00"), 80.0, 80.0)
    assert got["N", dt.date(2022, 1, 1)] == (1, None, money("0.00"), money("0.00"), 0.0, 0.0)


def test_portions_of_supplies(spark, tmp_path):
    tables = _tables()
    tables["raw_supplies"] += [("s1", "berry jam", None, True, "A", D(2023, 1, 1))]
    got = sorted(map(tuple, sales.supply_usage(spark, write_tables(spark, str(tmp_path), tables)).collect()))
    monday, new_year = dt.date(2023, 3, 27), dt.date(2024, 1, 1)
    assert got == [
        ("l1", monday, "s1", "berry jam", True, 1, Decimal("3.00")), ("l1", monday, "s2", "bread", True, 1, Decimal("0.50")),
        ("l1", new_year, "s1", "berry jam", True, 3, Decimal("8.00")), ("l1", new_year, "s2", "bread", True, 2, Decimal("1.00")),
    ]


def test_products_without_recent_sales(spark, tmp_path):
    tables = _tables()
    tables["raw_orders"] += [("q1", "l1", "c1", 1, 0, 1, D(2023, 11, 29)), ("q2", "l1", "c1", 1, 0, 1, D(2023, 11, 28, 23)), ("q3", "l1", "c1", 1, 0, 1, D(2024, 2, 29, 7))]
    tables["raw_items"] += [("m1", "q1", "F"), ("m2", "q2", "N")]
    got = {r.product_id: r.last_sold_at for r in sales.stale_catalog_products(spark, write_tables(spark, str(tmp_path), tables)).collect()}
    assert got == {"N": D(2023, 11, 28, 23), "C": D(2023, 3, 31, 8), "c": None, "D ": None}


def test_forecast_beats_the_count_of_four_weeks_before(spark, data_dir):
    for tables in ("sf0.01", "sf0.1"):
        rows = sales.store_order_forecast(spark, f"{data_dir}/{tables}").collect()
        orders = spark.read.parquet(f"{data_dir}/{tables}/raw_orders.parquet")
        found = orders.selectExpr("store_id", "date(ordered_at) AS day", "id").distinct().groupBy("store_id", "day").count().collect()
        counts = {(r[0], r[1]): r[2] for r in found}
        last = max(day for _, day in counts)
        assert len(rows) == 56 * len({s for s, _ in counts}) and min(r.expected_orders for r in rows) >= 0
        back = [r for r in rows if r.kind == "backtest"]
        assert {r.day for r in back} == {last - dt.timedelta(d) for d in range(28)}
        assert all(r.actual_orders == counts.get((r.location_id, r.day), 0) for r in back)
        assert all(r.actual_orders is None and r.day > last for r in rows if r.kind == "forecast")
        before = lambda r: counts.get((r.location_id, r.day - dt.timedelta(28)), 0)
        squares = lambda guess: sum((guess(r) - r.actual_orders) ** 2 for r in back)
        assert squares(lambda r: r.expected_orders) < 0.8 * squares(before)


def test_forecast_of_a_weekly_pattern_and_a_new_store(spark, tmp_path):
    start = D(2024, 1, 1, 9)  # a Monday
    orders = [(f"{d}-{k}", "old", "c", 1, 0, 1, start + dt.timedelta(d)) for d in range(210) for k in range(9 if d % 7 == 5 else 2)]
    orders.append(("new", "late", "c", 1, 0, 1, start + dt.timedelta(205)))
    rows = sales.store_order_forecast(spark, write_tables(spark, str(tmp_path), {"raw_orders": orders})).collect()
    for r in rows:
        if r.location_id == "old":
            assert r.expected_orders == pytest.approx(9 if r.day.weekday() == 5 else 2, rel=0.3)
        elif r.kind == "backtest":
            assert r.expected_orders == 0
    empty = write_tables(spark, str(tmp_path / "empty"), {"raw_orders": []})
    assert sales.store_order_forecast(spark, empty).collect() == []
