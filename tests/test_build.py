"""The nightly build: layers, isolation of failures, restart."""

from __future__ import annotations

import os
import shutil

import pytest

from martkit.plans import build
from martkit.schemas import ALL_SOURCES
from tests.fixtures import edge_tables, write_tables


def _source(spark, folder):
    """The edge tables and empty usage logs."""
    return write_tables(spark, folder, {name: [] for name in ALL_SOURCES} | edge_tables())


def _report(df):
    return {r.model: (r.layer, r.materialization, r.rows) for r in df.collect()}


def test_nightly_build_publishes_every_model(spark, sf_small):
    report = _report(build.nightly_build(spark, sf_small, env="dev"))
    assert len(report) == 18
    assert report["fct_orders"][:2] == ("silver", "table")
    assert report["stg_orders"][:2] == ("bronze", "view")
    assert report["daily_spend"][:2] == ("gold", "view")
    assert spark.table("dev_silver.fct_orders").count() == report["fct_orders"][2]
    assert spark.table("dev_audit.check_results").count() == 26


def test_failed_model_skips_only_its_descendants(spark, tmp_path):
    folder = _source(spark, str(tmp_path / "src"))
    shutil.rmtree(os.path.join(folder, "raw_supplies.parquet"))
    with pytest.raises(build.BuildFailed) as failure:
        build.nightly_build(spark, folder, env="dev")
    assert set(failure.value.failures) == {"stg_supplies"}
    report = {model: rest for model, *rest in failure.value.report}
    for failed in ("stg_supplies", "product_supply_costs", "dim_products", "fct_order_items", "fct_orders"):
        assert report[failed][2] is None
    assert report["dim_customers"][2] == 1
    assert report["stg_orders"][2] == 3
    checks = {(r.model, r.check): r.failures for r in spark.table("dev_audit.check_results").collect()}
    assert len(spark.table("dev_audit.check_results").collect()) == 26
    assert checks["dim_products", "unique"] is None and checks["dim_customers", "unique"] == 0


def test_only_known_environments(spark, sf_small):
    with pytest.raises(ValueError):
        build.nightly_build(spark, sf_small, env="production")


def test_restart_reuses_finished_tables(spark, tmp_path):
    folder = _source(spark, str(tmp_path / "src"))
    first = _report(build.nightly_build(spark, folder, env="dev", run_id="r1"))
    files = set(spark.table("dev_silver.fct_orders").inputFiles())
    assert _report(build.nightly_build(spark, folder, env="dev", run_id="r1")) == first
    assert set(spark.table("dev_silver.fct_orders").inputFiles()) == files
    build.nightly_build(spark, folder, env="dev", run_id="r2")
    assert not files & set(spark.table("dev_silver.fct_orders").inputFiles())


def test_development_build_only_reads_production(spark, tmp_path):
    folder = _source(spark, str(tmp_path / "src"))
    spark.sql("DROP TABLE IF EXISTS prd_silver.dim_customers")
    with pytest.raises(ValueError):
        build.dev_deferred_build(spark, folder)
    build.nightly_build(spark, folder, env="prd")
    before = set(spark.table("prd_silver.dim_products").inputFiles())
    build.dev_deferred_build(spark, folder)
    assert set(spark.table("prd_silver.dim_products").inputFiles()) == before


def test_deferred_build_reads_unchanged_parents_from_production(spark, tmp_path):
    folder = _source(spark, str(tmp_path / "src"))
    build.nightly_build(spark, folder, env="prd")
    report = _report(build.deferred_build(spark, folder, ["dim_products"], env="dev", defer_to="prd"))
    assert set(report) == {"dim_products", "fct_order_items", "fct_orders"}
    assert report["fct_orders"][2] == 2


def test_order_fact_reads_the_item_fact_without_shuffling_it(spark, tmp_path):
    build.nightly_build(spark, _source(spark, str(tmp_path / "src")), env="dev")
    model = next(m for m in build.MODELS if m.name == "fct_orders")
    items, orders = spark.table("dev_silver.fct_order_items"), spark.table("dev_bronze.stg_orders")
    fact = model.build({"fct_order_items": items, "stg_orders": orders})
    plan = fact._jdf.queryExecution().executedPlan().toString().split("\n")
    assert "Bucketed: true" in next(line for line in plan if "FileScan" in line and "fct_order_items" in line)
    assert sum("Exchange" in line and "order_id" in line for line in plan) == 1  # the orders
    assert sorted(fact.collect(), key=str) == sorted(spark.table("dev_silver.fct_orders").collect(), key=str)


def test_command_line_lists_and_runs_jobs(spark, tmp_path):
    from martkit import cli

    known = cli.jobs()
    assert {"nightly_build", "daily_spend", "metric_query_example", "fct_orders"} <= set(known)
    folder = write_tables(spark, str(tmp_path / "src"), edge_tables())
    out = str(tmp_path / "out")
    cli.main(["monthly_store_performance", "--source", folder, "--output", out])
    assert spark.read.parquet(out).count() == 1


def test_bucketed_bronze_feeds_the_item_fact_without_shuffling_items(spark, sf_small):
    from pyspark.sql import functions as F

    from martkit.plans.models import StarSchema
    from martkit.plans import retail

    build.load_shop_sources(spark, sf_small, env="bk", buckets=8)
    build.load_shop_sources(spark, sf_small, env="bk", buckets=8)  # republish in place
    assert spark.table("bk_bronze.raw_items").count() == spark.read.parquet(
        os.path.join(sf_small, "raw_items.parquet")).count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = StarSchema(spark, "catalog:bk_bronze").fct_order_items
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    item_scan = [line for line in plan.split("\n") if "raw_items" in line][0]
    assert "Bucketed: true" in item_scan
    expected = retail.fct_order_items(spark, sf_small).agg(F.count(F.lit(1)), F.sum("profit_per_item")).first()
    got = fact.agg(F.count(F.lit(1)), F.sum("profit_per_item")).first()
    assert tuple(got) == tuple(expected)
