"""The metric evaluator: filters, grains, star joins and fan-out safety."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martkit.operators.metrics import CATALOG, Dim, Metric, metric_query
from martkit.plans.metrics import MetricModels
from tests.fixtures import edge_tables, write_tables


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    return MetricModels(spark, write_tables(spark, str(tmp_path_factory.mktemp("metrics")), edge_tables()))


def test_catalogue_has_sixty_metrics():
    assert len(CATALOG) == 60
    kinds = [m.kind for m in CATALOG]
    assert (kinds.count("sum"), kinds.count("average"), kinds.count("count_distinct"), kinds.count("count")) == (
        24, 32, 3, 1,
    )


def test_no_dimensions_gives_one_row(models):
    rows = metric_query(models, ["fct_orders.total_revenue", "fct_orders.total_orders"]).collect()
    assert len(rows) == 1
    assert rows[0].total_revenue == Decimal("25.44") and rows[0].total_orders == 2


def test_star_join_to_store_attributes(models):
    rows = metric_query(models, ["fct_order_items.total_revenue"], by=["dim_locations.location_name"]).collect()
    assert [(r.location_name, r.total_revenue) for r in rows] == [("Main ", Decimal("24.00"))]


def test_filter_and_grain(models):
    rows = metric_query(
        models,
        ["fct_order_items.total_profit", "fct_order_items.avg_profit_margin"],
        by=[Dim("fct_order_items.order_date", grain="WEEK", alias="week")],
        where=[("dim_products.product_type", "=", "jaffle")],
    ).collect()
    assert [(r.week, r.total_profit) for r in rows] == [(dt.date(2024, 1, 1), Decimal("16.00"))]
    assert rows[0].avg_profit_margin == pytest.approx(80.0)


def test_order_metrics_through_items_count_each_order_once(models):
    rows = metric_query(models, ["fct_orders.total_revenue"], by=["fct_order_items.product_type"]).collect()
    got = {r.product_type: r.total_revenue for r in rows}
    assert got == {"jaffle": Decimal("25.44"), "beverage": Decimal("25.44"), None: Decimal("0.00")}


def test_custom_metric_and_errors(models):
    rows = metric_query(models, [Metric("items", "fct_order_items", None, "count")]).collect()
    assert rows[0]["items"] == 4
    with pytest.raises(KeyError):
        metric_query(models, ["fct_orders.no_such_metric"])
    with pytest.raises(ValueError):
        metric_query(models, ["fct_orders.total_revenue"], by=[Dim("fct_orders.order_date", grain="raw")])


def test_in_filter_and_unknown_operator(models):
    rows = metric_query(
        models, ["fct_order_items.total_revenue"], where=[("fct_order_items.product_id", "in", ["A", "B"])]
    ).collect()
    assert rows[0].total_revenue == Decimal("24.00")
    with pytest.raises(ValueError):
        metric_query(models, ["fct_order_items.total_revenue"], where=[("fct_order_items.product_id", "~", "A")])


def test_metrics_do_not_depend_on_what_else_is_asked_for(spark, tmp_path):
    tables = edge_tables(repeat_item=True)
    first = tables["raw_orders"][0]
    tables["raw_orders"] += [(*first[:5], first[5] + 100, first[6]), (*first[:5], first[5] + 200, first[6])]  # re-sent
    models = MetricModels(spark, write_tables(spark, str(tmp_path), tables))
    by = ["fct_order_items.product_type"]
    names = ["total_orders", "total_revenue", "total_tax"]
    together = {r.product_type: r for r in metric_query(models, [f"fct_orders.{n}" for n in names], by).collect()}
    for name in names:
        alone = {r.product_type: r[name] for r in metric_query(models, [f"fct_orders.{name}"], by).collect()}
        assert alone == {kind: row[name] for kind, row in together.items()}
    assert together["jaffle"].total_orders == together["beverage"].total_orders == 3

    plain = metric_query(models, ["fct_order_items.total_revenue"]).first().total_revenue
    for column in ("location_id", "customer_id"):
        parts = metric_query(models, ["fct_order_items.total_revenue"], [f"fct_orders.{column}"]).collect()
        assert sum(r.total_revenue for r in parts) == plain
