"""Stored views: equal to the models as DataFrames, readable by other sessions, comparable."""

from __future__ import annotations

import pytest

from martkit.operators.comparison import compare_tables
from martkit.plans import build, monitoring, retail
from martkit.schemas import ALL_SOURCES
from tests.fixtures import edge_tables, write_tables

VIEWS = [m for m in build.MODELS if m.materialization == "view"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_views_hold_the_rows_of_their_models(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    _, _, errors = build.build_models(spark, folder, "dev", select={m.name for m in VIEWS})
    assert not errors
    other = spark.newSession()
    for m in VIEWS:
        view = other.table(f"dev_{m.layer}.{m.name}")
        model = getattr(retail if hasattr(retail, m.name) else monitoring, m.name)(spark, folder)
        assert view.dtypes == model.dtypes, m.name
        got = compare_tables(spark.table(f"dev_{m.layer}.{m.name}"), model).first()
        assert (got.only_left, got.only_right) == (0, 0) and got.left_rows > 0, (m.name, got)


def test_rows_are_paired_one_to_one(spark):
    schema = "a int, b string, c double"
    left = spark.createDataFrame([(1, "x", 0.1)] * 3 + [(None, None, None)] * 2 + [(2, "y ", 0.3)], schema)
    right = spark.createDataFrame([(1, "x", 0.1 + 1e-9)] * 2 + [(None, None, None)] * 4 + [(2, "y", 0.3)], schema)
    assert tuple(compare_tables(left, right).first()) == (6, 7, 2, 3)
    assert tuple(compare_tables(left, None).first()) == (6, 6, 0, 0)
    assert tuple(compare_tables(left, right.withColumnRenamed("a", "z")).first()) == (6, 7, 6, 7)
    assert tuple(compare_tables(left.limit(0), right).first()) == (0, 7, 0, 7)
    assert tuple(compare_tables(left.limit(0), right.limit(0)).first()) == (0, 0, 0, 0)


def test_diff_of_a_changed_view(spark, tmp_path):
    tables = {name: [] for name in ALL_SOURCES} | edge_tables()
    tables["raw_items"] = [*tables["raw_items"], ("i8", "o1", " a"), ("i9", "o1", "b")]
    folder = write_tables(spark, str(tmp_path / "src"), tables)
    shop = {m.name for m in build.MODELS if m.layer != "gold"}
    build.build_models(spark, folder, "prd", select=shop)
    before = set(spark.table("prd_silver.fct_order_items").inputFiles())
    diff = {r.model: tuple(r)[1:] for r in build.environment_diff(spark, folder).collect()}
    assert set(diff) == shop
    assert diff["stg_order_items"] == (8, 8, 2, 2)
    assert diff["fct_order_items"] == (4, 6, 0, 2)  # both repaired items join their products now
    assert diff["fct_orders"] == (2, 2, 1, 1)
    assert diff["dim_products"] == (5, 5, 0, 0)
    for production, development, only_production, only_development in diff.values():
        assert production - only_production == development - only_development
    assert set(spark.table("prd_silver.fct_order_items").inputFiles()) == before

    with pytest.raises(build.BuildFailed, match="stg_orders"):
        build.environment_diff(spark, folder, {"stg_orders": "SELECT nothing FROM {raw_orders}"})
    with pytest.raises(ValueError, match="no_such_view"):
        build.environment_diff(spark, folder, {"no_such_view": "SELECT 1"})
    spark.sql("DROP VIEW prd_bronze.stg_products")
    with pytest.raises(ValueError, match="stg_products"):
        build.environment_diff(spark, folder)
