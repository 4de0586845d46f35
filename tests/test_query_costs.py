"""Credits shared among queries, and dependencies between nodes, by hand-built logs."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from martkit.operators.lineage import reachable
from martkit.plans import lineage, monitoring
from martkit.schemas import ALL_SOURCES
from tests.fixtures import write_tables

D = dt.datetime


def _query(id, start, end, warehouse=1, node=None, elapsed=0):
    tag = node and json.dumps({"app": "dbt", "node_name": node})
    given = {"query_id": id, "warehouse_id": warehouse, "start_time": start, "end_time": end, "user_name": "u",
             "query_tag": tag, "total_elapsed_time": elapsed}
    return tuple(given.get(f.name) for f in ALL_SOURCES["query_log"])


def _usage(start, end, credits, warehouse=1, usage_type="compute"):
    return (start, end, "WAREHOUSE_METERING", usage_type, None, warehouse, "WH", None, credits and Decimal(credits))


def test_credits_are_shared_by_time(spark, tmp_path):
    at = lambda hour, minute=0, day=1: D(2024, 1, day, hour, minute)
    tables = {
        "warehouse_usage": [
            _usage(at(1), at(2), "4"), _usage(at(1), at(2), "4"), _usage(at(1), at(2), "2"),  # a repeat counts once
            _usage(at(2), at(3), "3"), _usage(at(5), at(5), "7"), _usage(at(6), at(7), None), _usage(at(0), at(1), "9", 2),
            _usage(at(1), at(2), "100", usage_type="cloud services"), _usage(at(0, day=2), at(4, day=2), "8"),
        ],
        "query_log": [
            _query("a", at(1), at(1, 30)), _query("b", at(1, 45), at(2, 15)), _query("b", at(1, 45), at(2, 15)),
            _query("c", at(4), at(6)), _query("d", at(6), at(6, 1)), _query("e", at(1), at(2), None),
            _query("f", at(23), at(3, day=2)), _query("g", at(1, day=2), at(1, day=2)),
        ],
        "usage_rates": [(dt.date(2024, 1, 1), "WAREHOUSE_METERING", Decimal("3"), "credits", "USD")] * 2,
    }
    folder = write_tables(spark, str(tmp_path), tables)
    got = {r.query_id: (r.compute_credits, r.spend) for r in monitoring.cost_per_query(spark, folder).collect()}
    none = (None, None)
    assert got == {"a": (4, 12), "b": (5, 15), "c": none, "d": (0, 0), "e": none, "f": (8, None), "g": none}
    idle = monitoring.warehouse_idle_spend(spark, folder).collect()
    assert sorted(r.usage for r in idle) == [7, 9]  # a period of no length is idle even while a query runs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_costs_and_idle_usage_are_all_metered_credits(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    costs = monitoring.cost_per_query(spark, folder).agg({"compute_credits": "sum"}).first()[0]
    idle = monitoring.warehouse_idle_spend(spark, folder).agg({"usage": "sum"}).first()[0]
    usage = spark.read.parquet(f"{folder}/warehouse_usage.parquet").distinct()
    metered = usage.where("service = 'WAREHOUSE_METERING' AND usage_type = 'compute' AND warehouse_id IS NOT NULL")
    assert costs + float(idle or 0) == pytest.approx(float(metered.agg({"usage": "sum"}).first()[0]))


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_paths_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    edges = {(rng.randrange(25), rng.randrange(25)) for _ in range(35)} | {(i, i + 1) for i in range(30, 47)}
    next_ = defaultdict(set)
    for a, b in edges:
        next_[a].add(b)
    expected = set()
    for start in list(next_):
        seen, level, distance = {start}, {start}, 0
        while level := {b for a in level for b in next_[a]} - seen:
            distance += 1
            seen |= level
            expected |= {(start, b, distance) for b in level}
    got = reachable(spark.createDataFrame(sorted(edges), "a int, b int"), "a", "b").collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def _access(query, *names, direct=(), user="ann", day=1):
    objects = lambda found: [(name, "Table", 1) for name in found]
    given = {"query_id": query, "query_start_time": D(2024, 2, day), "user_name": user,
             "direct_objects_accessed": objects(direct), "base_objects_accessed": objects(names)}
    return tuple(given[f.name] for f in ALL_SOURCES["access_log"])


def test_dependencies_and_use_of_nodes(spark, tmp_path):
    at = D(2024, 1, 1)
    tables = {
        "query_log": [
            _query("1", at, at, node="orders", elapsed=5), _query("2", at, D(2024, 1, 2), node="Orders"), _query("3", at, at, node="report"),
            _query("4", at, at, node="stage"), _query("5", at, at, node="stage", elapsed=7), _query("6", at, at),
        ],
        "access_log": [
            _access("1", "DB.S.STAGE", "DB.S.STAGE"), _access("2", "OTHER.S.STAGE"), _access("3", "DB.S.ORDERS", "DB.S.REPORT"),
            _access("4", "DB.S.REPORT", "RAW"), _access("6", "DB.S.ORDERS", direct=["DB.S.VIEW"]), _access("6", "DB.S.ORDERS", direct=["DB.S.VIEW"]),
            _access("x", "orders", user="bob", day=3), _access("y", 'DB.S."Stage"'),
        ],
    }
    folder = write_tables(spark, str(tmp_path), tables)
    assert sorted(map(tuple, lineage.downstream_impact(spark, folder).collect())) == [
        ("orders", "report", 1, 1), ("orders", "stage", 2, 0), ("report", "orders", 2, 0),
        ("report", "stage", 1, 1), ("stage", "orders", 1, 2), ("stage", "report", 2, 0),
    ]
    day = lambda n: D(2024, 2, n)
    assert sorted(tuple(r)[:3] + tuple(r)[4:] for r in lineage.model_build_and_use(spark, folder).collect()) == [
        ("Orders", 1, 0, 2, 2, day(3)), ("orders", 1, 5, 2, 2, day(3)), ("report", 1, 0, 0, 0, None), ("stage", 2, 7, 0, 0, None),
    ]
