"""Known answers of cohort retention, product pairs and idle warehouse spend."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martkit.plans import monitoring, reports
from martkit.schemas import ALL_SOURCES
from tests.fixtures import write_tables

D = dt.datetime


def _order(id, store, customer, month, day=3):
    return (id, store, customer, 100, 0, 100, D(2024, month, day, 12))


def test_store_cohort_retention(spark, tmp_path):
    orders = [
        _order("1", "s", "a", 1), _order("2", "s", "b", 1), _order("3", "s", "a", 1, 9), _order("4", "s", "a", 3),
        _order("4", "s", "a", 3), _order("5", "s", "c", 3), _order("6", "s", None, 4), _order("7", "t", "a", 2),
    ]
    got = reports.store_cohort_retention(spark, write_tables(spark, str(tmp_path), {"raw_orders": orders})).collect()
    jan, mar, apr = (dt.date(2024, m, 1) for m in (1, 3, 4))
    assert sorted(map(tuple, got)) == [("s", jan, mar, 2, 1, 0.5), ("s", jan, apr, 2, 0, 0.0), ("s", mar, apr, 1, 0, 0.0)]


def test_products_bought_together(spark, tmp_path):
    items = [("1", "o1", "A"), ("2", "o1", "A"), ("3", "o1", "B"), ("4", "o2", "A"), ("5", "o3", "B"), ("6", "o3", "C"),
             ("7", "oX", "C"), ("8", "o2", "a"), ("9", "o2", None), ("10", "o4", "A"), ("11", "o4", "B")]
    tables = {
        "raw_items": items,
        "raw_orders": [_order(f"o{k}", "s", "a", 1) for k in (1, 2, 3, 4)] + [_order("o1", "s", "a", 2)],
        "raw_products": [(p, p, None, 100, None) for p in "ABC"],
    }
    got = reports.products_bought_together(spark, write_tables(spark, str(tmp_path), tables)).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 2, 3, 3, 2 * 4 / 9), ("B", "C", 1, 3, 1, 4 / 3)]


def test_warehouse_idle_spend(spark, tmp_path):
    def usage(hour, credits, warehouse=1):
        times = D(2024, 1, 1, hour), D(2024, 1, 1, hour + 1)
        return (*times, "WAREHOUSE_METERING", "compute", None, warehouse, "WH", None, credits and Decimal(credits))

    def query(id, start, end, warehouse=1):
        given = {"query_id": id, "warehouse_id": warehouse, "start_time": start, "end_time": end}
        return tuple(given.get(f.name) for f in ALL_SOURCES["query_log"])

    tables = {
        "warehouse_usage": [usage(h, "1.5") for h in (1, 2, 3, 5, 5)] + [usage(6, None), usage(1, "2", 2)],
        "query_log": [
            query("a", D(2024, 1, 1, 1, 30), D(2024, 1, 1, 3)),  # ends as the third hour begins
            query("b", D(2024, 1, 1, 5, 10), D(2024, 1, 1, 5, 10)),  # takes no time
            query("c", D(2024, 1, 1, 0), D(2024, 1, 1, 9), 3),
        ],
        "usage_rates": [(dt.date(2024, 1, 1), "WAREHOUSE_METERING", Decimal("3"), "credits", "USD")] * 2,
    }
    got = monitoring.warehouse_idle_spend(spark, write_tables(spark, str(tmp_path), tables)).collect()
    assert sorted((r.warehouse_id, r.start_time.hour, r.spend) for r in got) == [(1, 3, 4.5), (1, 5, 4.5), (1, 6, 0.0), (2, 1, 6.0)]
