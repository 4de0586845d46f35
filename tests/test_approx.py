"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from martkit.functions import month_start
from martkit.plans import approx, monitoring


def test_distinct_customers_within_five_percent(spark, sf_small):
    got = approx.approx_distinct_customers_by_store_month(spark, sf_small)
    exact = (
        spark.read.parquet(os.path.join(sf_small, "raw_orders.parquet"))
        .groupBy(F.col("store_id").alias("location_id"), month_start("ordered_at").alias("month"))
        .agg(F.count_distinct("customer").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = got.join(exact, ["location_id", "month"]).collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert r.orders == r.n
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact
        assert (r.approx_customers == 0) == (r.exact == 0)


def test_latency_quantiles_within_rank_error(spark, sf_small):
    got = {r.warehouse_name: r for r in approx.approx_query_latency_quantiles(spark, sf_small).collect()}
    log = spark.read.parquet(os.path.join(sf_small, "query_log.parquet")).dropDuplicates(["query_id"])
    for wh, values in (
        log.groupBy("warehouse_name").agg(F.sort_array(F.collect_list("total_elapsed_time")).alias("v")).collect()
    ):
        r, n = got[wh], len(values)
        assert r.queries == n
        assert r.p50_ms <= r.p90_ms <= r.p99_ms
        for q, value in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_table_readers_within_five_percent(spark, sf_small):
    got = approx.approx_distinct_table_readers(spark, sf_small)
    exact = monitoring.base_table_access(spark, sf_small).groupBy(
        "full_table_name", month_start("query_start_time").alias("month")
    ).agg(F.count_distinct("user_name").alias("u"), F.count_distinct("query_id").alias("q"))
    for r in got.join(exact, ["full_table_name", "month"]).collect():
        assert abs(r.approx_users - r.u) <= 0.05 * r.u
        assert abs(r.approx_queries - r.q) <= 0.05 * r.q
