"""Hand-computed answers of table accesses, credit rates and the metrics built on single models."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from martkit.plans import metrics, monitoring
from martkit.schemas import ALL_SOURCES
from tests.fixtures import edge_tables, write_tables

D = dt.datetime


def _row(source, **given):
    return tuple(given.get(f.name) for f in ALL_SOURCES[source])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = edge_tables()
    tables["raw_stores"] += [("l2", None, D(2020, 12, 31, 23), Decimal("0.0900")), ("l3", "New", D(2021, 1, 1), Decimal("0.0400"))]

    def access(query, when, user, direct, base):
        return _row("access_log", query_id=query, query_start_time=when, user_name=user,
                    direct_objects_accessed=direct, base_objects_accessed=base)

    table = lambda name: (name, "Table", 1)
    first = access("q1", D(2024, 1, 31, 23), "ann", [("DB.S.V", "View", 2), table("DB.S.A")], [table("DB.S.A"), table("DB.S.A"), ('DB.S."b"', "Table", 3)])
    tables["access_log"] = [
        first, first,  # delivered twice
        access("q2", D(2024, 2, 1), "bob", [table("DB.S.A"), ("DB.S.X", None, 4)], [table("DB.S.A"), ("DB.S.X", None, 4)]),
        access("q3", D(2024, 2, 2), "bob", [], []),
    ]
    rate = lambda size, kind, credits: (size, kind, credits and Decimal(credits))
    tables["warehouse_size_rates"] = [rate("Small", "STANDARD", "2"), rate("Small", "STANDARD", "2"), rate("Large", "STANDARD", "8"), rate("Large", "HIGH-MEMORY", "12")]
    usage = lambda day, kind, amount: _row("warehouse_usage", start_time=D(2024, 1, day, 1), end_time=D(2024, 1, day, 2), service="PIPE", usage_type=kind, usage=amount and Decimal(amount))
    tables["warehouse_usage"] = [
        usage(1, "compute", "4"), usage(1, "compute", "4"), usage(1, "adjustment for included cloud services", "-1"),
        usage(2, "compute", "6"), usage(3, "compute", None),
    ]
    tables["usage_rates"] = [(dt.date(2024, 1, d), "PIPE", Decimal(p), "credits", "USD") for d, p in ((1, "2"), (3, "4"))]

    def query(id, node, elapsed, scanned, credits, app="dbt"):
        return _row("query_log", query_id=id, query_tag=json.dumps({"app": app, "node_name": node}), total_elapsed_time=elapsed,
                    bytes_scanned=scanned, credits_used_cloud_services=Decimal(credits), start_time=D(2024, 1, 1))

    repeated = query("1", "orders", 10, 100, "0.5")
    tables["query_log"] = [repeated, repeated, query("2", "orders", 20, 300, "1"), query("3", None, 7, 0, "0"), query("4", "orders", 99, 9, "9", app="other")]
    return write_tables(spark, str(tmp_path_factory.mktemp("known")), tables)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_table_accesses(spark, folder):
    base = monitoring.base_table_access(spark, folder).collect()
    found = {(r.query_id, r.full_table_name): (r.query_start_time, r.user_name) for r in base}
    first, second = (D(2024, 1, 31, 23), "ann"), (D(2024, 2, 1), "bob")
    assert found == {("q1", "DB.S.A"): first, ("q1", 'DB.S."b"'): first, ("q2", "DB.S.A"): second}
    assert len(base) == 3 == len({r._unique_id for r in base})
    direct = monitoring.direct_table_access(spark, folder).collect()
    assert sorted((r.query_id, r.full_table_name) for r in direct) == [("q1", "DB.S.A"), ("q2", "DB.S.A")]
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert _rows(metrics.base_access_metrics(spark, folder)) == [('DB.S."b"', jan, 1), ("DB.S.A", jan, 1), ("DB.S.A", feb, 1)]
    assert _rows(metrics.direct_access_metrics(spark, folder)) == [("DB.S.A", jan, 1), ("DB.S.A", feb, 1)]


def test_credit_rates(spark, folder):
    assert _rows(monitoring.credit_rates(spark, folder)) == [
        ("Large", "HIGH-MEMORY", 12, 0.2, 12 / 3600), ("Large", "STANDARD", 8, 8 / 60, 8 / 3600), ("Small", "STANDARD", 2, 2 / 60, 2 / 3600),
    ]
    per_type = {r[0]: r[1:] for r in _rows(metrics.credit_rate_metrics(spark, folder))}
    assert per_type == {"HIGH-MEMORY": (1, 12, 0.2, pytest.approx(12 / 3600)), "STANDARD": (2, 5, pytest.approx(5 / 60), pytest.approx(5 / 3600))}


def test_spend_and_query_metrics(spark, folder):
    # Day 1 has 4 credits, 3 net, at 2 each; day 2 has 6 without a rate; day 3 has none at 4 each.
    assert _rows(metrics.daily_spend_metrics(spark, folder)) == [
        (dt.date(2024, 1, 1), "PIPE", 10, pytest.approx(10 / 3), 9, 3.0, 8.0, 4.0, 6.0, 3.0, 3.0)
    ]
    assert _rows(metrics.tool_query_metrics(spark, folder)) == [
        ("orders", 2, 30, 15.0, 400, 200.0, Decimal("1.5"), 0.75), (None, 1, 7, 7.0, 0, 0.0, 0, 0.0),
    ]


def test_cost_location_and_product_metrics(spark, folder):
    assert _rows(metrics.supply_cost_metrics(spark, folder)) == [(2, 7, 3.5)]  # A costs 1.50 + 0.50 now, B 5.00
    assert _rows(metrics.location_tax_metrics(spark, folder)) == [(2020, 2, pytest.approx(0.075)), (2021, 1, pytest.approx(0.04))]
    assert _rows(metrics.product_metrics_by_type(spark, folder)) == [
        ("beverage", 6, 3.0, 5, pytest.approx(5 / 3), 1, 0.5, 25.0), ("jaffle", 10, 10.0, 2, 2.0, 8, 8.0, 80.0), (None, 0, 0.0, 0, 0.0, 0, 0.0, 0.0),
    ]
