"""Incremental stores converge to a full rebuild, rerun and restart included."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from martkit import schemas
from martkit.operators import incremental as inc
from martkit.operators import costs, marts, monitoring, staging
from martkit.plans.models import StarSchema
from tests.fixtures import edge_tables, write_tables
from tests.oracle_compare import assert_same_rows

D = dt.datetime


def _df(spark, name, rows):
    return spark.createDataFrame(rows, schemas.ALL_SOURCES[name])


def test_order_facts_merge_equals_rebuild(spark, tmp_path):
    tables = edge_tables()
    tables["raw_orders"].append(("o1", "l1", "c1", 2500, 150, 2650, D(2024, 1, 7, 23, 59, 59)))  # re-sent
    tables["raw_items"].append(("i7", "o3", "F"))  # late item of an earlier order
    folder = write_tables(spark, str(tmp_path / "src"), tables)
    s = StarSchema(spark, folder)
    orders, items = tables["raw_orders"], tables["raw_items"]
    batches = [(orders[:2], items[:3]), (orders[2:3], items[3:6]), (orders[3:], items[6:])]
    state = str(tmp_path / "state")
    store = inc.OrderFactStore(spark, state, buckets=4)
    for k, (o, i) in enumerate(batches[:2]):
        store.merge(k, _df(spark, "raw_orders", o), _df(spark, "raw_items", i), s.sources["raw_products"],
                    s.sources["raw_supplies"], s.sources["raw_customers"], s.sources["raw_stores"])
    store.merge(1, _df(spark, "raw_orders", batches[1][0]), _df(spark, "raw_items", batches[1][1]),
                s.sources["raw_products"], s.sources["raw_supplies"], s.sources["raw_customers"],
                s.sources["raw_stores"])
    restarted = inc.OrderFactStore(spark, state, buckets=4)
    o, i = batches[2]
    restarted.merge(2, _df(spark, "raw_orders", o), _df(spark, "raw_items", i), s.sources["raw_products"],
                    s.sources["raw_supplies"], s.sources["raw_customers"], s.sources["raw_stores"])
    assert_same_rows(
        [tuple(r) for r in restarted.order_fact().select(*s.fct_orders.columns).collect()],
        [tuple(r) for r in s.fct_orders.collect()],
    )
    assert_same_rows(
        [tuple(r) for r in restarted.item_fact().select(*s.fct_order_items.columns).collect()],
        [tuple(r) for r in s.fct_order_items.collect()],
    )
    versions = restarted.order_fact().where("order_id = 'o1'").count()
    assert versions == 2


USAGE = [
    (D(2024, 1, 1, 1), D(2024, 1, 1, 2), "WAREHOUSE_METERING", "compute", None, 1, "WH", "DB", Decimal("1.5")),
    (D(2024, 1, 1, 1), D(2024, 1, 1, 2), "WAREHOUSE_METERING", "compute", None, 1, "WH", "DB", Decimal("1.5")),
    (D(2024, 1, 1, 3), D(2024, 1, 1, 4), "WAREHOUSE_METERING", "adjustment for included cloud services",
     None, 1, "WH", "DB", Decimal("-0.5")),
    (D(2024, 2, 1, 3), D(2024, 2, 1, 4), "STORAGE", "storage", "database", None, None, None, Decimal("2")),
    (D(2024, 1, 1, 5), D(2024, 1, 1, 6), "WAREHOUSE_METERING", "compute", None, 1, "WH", "DB", Decimal("1.0")),
    (D(2024, 1, 2, 5), D(2024, 1, 2, 6), "WAREHOUSE_METERING", "compute", None, 1, "WH", "DB", None),
]
RATES = [
    (dt.date(2024, 1, 1), "WAREHOUSE_METERING", Decimal("3"), "credits", "USD"),
    (dt.date(2024, 2, 1), "STORAGE", Decimal("23"), "TB days", "USD"),
]


def test_daily_spend_store_reworks_late_days(spark, tmp_path):
    rates = _df(spark, "usage_rates", RATES)
    store = inc.DailySpendStore(spark, str(tmp_path / "spend"))
    store.merge(0, _df(spark, "warehouse_usage", USAGE[:3]), rates)
    store.merge(1, _df(spark, "warehouse_usage", USAGE[3:4]), rates)
    store.merge(1, _df(spark, "warehouse_usage", USAGE[3:4]), rates)
    store.merge(2, _df(spark, "warehouse_usage", USAGE[4:]), rates)  # late rows for January
    expected = monitoring.daily_spend(_df(spark, "warehouse_usage", USAGE), rates)
    assert_same_rows([tuple(r) for r in store.table().select(*expected.columns).collect()],
                     [tuple(r) for r in expected.collect()])
    jan1 = store.table().where("date = '2024-01-01'").first()
    assert jan1.usage == Decimal("2.5") and jan1.usage_net_cloud_services == Decimal("2.0")
    assert jan1.spend == 7.5


def test_warehouse_history_handles_out_of_order_snapshots(spark, tmp_path):
    snaps = [
        (1, D(2024, 1, 1), "WH", "Small", "STANDARD"),
        (1, D(2024, 1, 3), "WH", "Large", "STANDARD"),
        (1, D(2024, 1, 2), "WH", "Small", "STANDARD"),
        (1, D(2024, 1, 4), "WH", "Small", "STANDARD"),
        (1, D(2024, 1, 3), "WH", "Large", "STANDARD"),
        (2, D(2024, 1, 1), "BI", None, "STANDARD"),
        (1, D(2024, 1, 2, 12), "WH", "Medium", "STANDARD"),
    ]
    store = inc.WarehouseHistoryStore(spark, str(tmp_path / "wh"))
    for k, part in enumerate([snaps[:2], snaps[2:5], snaps[5:]]):
        store.merge(k, _df(spark, "warehouse_snapshots", part))
    got = store.table().orderBy("warehouse_id", "valid_from").collect()
    periods = [(r.warehouse_id, r.warehouse_size, r.valid_from, r.valid_to, r.is_current) for r in got]
    assert periods == [
        (1, "Small", D(2024, 1, 1), D(2024, 1, 2, 12), False),
        (1, "Medium", D(2024, 1, 2, 12), D(2024, 1, 3), False),
        (1, "Large", D(2024, 1, 3), D(2024, 1, 4), False),
        (1, "Small", D(2024, 1, 4), None, True),
        (2, None, D(2024, 1, 1), None, True),
    ]


def test_query_history_adds_each_query_once(spark, tmp_path):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "query_log.parquet"))
    rows = log.withColumn("_n", F.monotonically_increasing_id())
    first, second = rows.where("_n % 2 = 0").drop("_n"), rows.where("_n % 2 = 1").drop("_n")
    store = inc.query_history_store(spark, str(tmp_path / "qh"))
    store.merge(0, second)
    store.merge(1, first)
    store.merge(1, first)
    inc.query_history_store(spark, str(tmp_path / "qh")).merge(2, log)
    out = store.table()
    assert out.count() == log.select("query_id").distinct().count()
    assert out.select("query_id").distinct().count() == out.count()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _shop(spark, tables):
    return {name: _df(spark, name, rows) for name, rows in tables.items() if name.startswith("raw_")}


def _facts(t):
    """Item and order fact of whole tables, without any store."""
    latest = costs.latest_supply_costs(staging.stg_supplies(t["raw_supplies"]))
    dimensions = (
        marts.dim_products(staging.stg_products(t["raw_products"]), costs.product_supply_costs(latest)),
        marts.dim_customers(staging.stg_customers(t["raw_customers"])),
        marts.dim_locations(staging.stg_locations(t["raw_stores"])),
    )
    items, orders = staging.stg_order_items(t["raw_items"]), staging.stg_orders(t["raw_orders"])
    return marts.fct_order_items(items, orders, *dimensions), marts.fct_orders_from_sources(items, orders, *dimensions)


CATALOGS = ("raw_products", "raw_supplies", "raw_customers", "raw_stores")


def _arrivals(tables):
    """Batches in which nothing comes first, items precede their orders, a price
    and a customer's name change, and an order is sent again."""
    orders, items = tables["raw_orders"], tables["raw_items"]
    dearer = [(r[0], r[1], r[2], (r[3] or 0) + 100, *r[4:]) for r in tables["raw_products"]]
    renamed = [(r[0], f"{r[1]} Jr") for r in tables["raw_customers"]]
    again = [(*orders[0][:5], orders[0][5] + 500, orders[0][6])]
    yield [], [], {}
    yield [], items[:4], {}
    yield orders, [], {}
    yield [], items[4:], {"raw_products": dearer}
    yield again, [], {"raw_customers": renamed}


def test_order_facts_equal_a_rebuild_after_every_batch(spark, tmp_path):
    tables = edge_tables()
    seen = {**tables, "raw_orders": [], "raw_items": []}
    for k, (orders, items, catalogs) in enumerate(_arrivals(tables)):
        seen |= catalogs
        seen["raw_orders"], seen["raw_items"] = seen["raw_orders"] + orders, seen["raw_items"] + items
        now = _shop(spark, seen)
        store = inc.OrderFactStore(spark, str(tmp_path / "state"), buckets=4)
        new = _df(spark, "raw_orders", orders), _df(spark, "raw_items", items)
        store.merge(k, *new, *(now[c] for c in CATALOGS))
        item_fact, order_fact = _facts(now)
        assert_same_rows(_rows(store.item_fact()), _rows(item_fact))
        assert_same_rows(_rows(store.order_fact()), _rows(order_fact))


def test_item_fact_equals_a_rebuild_after_every_batch(spark, tmp_path):
    tables = edge_tables()
    seen = {**tables, "raw_orders": [], "raw_items": []}
    for k, (orders, items, catalogs) in enumerate(_arrivals(tables)):
        seen |= catalogs
        seen["raw_orders"], seen["raw_items"] = seen["raw_orders"] + orders, seen["raw_items"] + items
        now = _shop(spark, seen)
        store = inc.ItemFactStore(spark, str(tmp_path / "state"), buckets=4)
        store.merge(k, _df(spark, "raw_items", items), now["raw_orders"], *(now[c] for c in CATALOGS))
        expected, _ = _facts({**now, "raw_items": now["raw_items"].dropDuplicates(["id"])})
        assert_same_rows(_rows(store.table()), _rows(expected))


def test_rates_that_arrive_after_the_usage_price_it(spark, tmp_path):
    store = inc.DailySpendStore(spark, str(tmp_path / "spend"))
    store.merge(0, _df(spark, "warehouse_usage", []), _df(spark, "usage_rates", []))
    assert store.table().count() == 0
    store.merge(1, _df(spark, "warehouse_usage", USAGE), _df(spark, "usage_rates", RATES[1:]))
    assert store.table().where("date = '2024-01-01'").first().spend is None
    store.merge(2, _df(spark, "warehouse_usage", []), _df(spark, "usage_rates", RATES))
    expected = monitoring.daily_spend(_df(spark, "warehouse_usage", USAGE), _df(spark, "usage_rates", RATES))
    assert_same_rows(_rows(store.table()), _rows(expected))
    assert store.table().where("date = '2024-01-01'").first().spend == 7.5


def test_a_merge_reads_and_writes_its_own_months_only(spark, tmp_path):
    rates = _df(spark, "usage_rates", RATES)
    store = inc.DailySpendStore(spark, str(tmp_path / "spend"))
    store.merge(0, _df(spark, "warehouse_usage", USAGE[:4]), rates)
    before = {f for f in store.table().inputFiles() if "2024-02" in f}
    store.merge(1, _df(spark, "warehouse_usage", USAGE[4:]), rates)
    assert {f for f in store.table().inputFiles() if "2024-02" in f} == before
    read = store._read("usage", {"k2024-01-01"}).select(F.input_file_name()).distinct().collect()
    assert read and all("2024-01" in f for f, in read)


def test_histories_start_with_an_empty_batch(spark, tmp_path):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "access_log.parquet"))
    counts = inc.AccessCountStore(spark, str(tmp_path / "counts"))
    history = inc.table_access_store(spark, str(tmp_path / "history"))
    for k, part in enumerate([log.limit(0), log, log]):
        counts.merge(k, part)
        history.merge(k, inc.flatten_access(part))
    expected = monitoring.base_table_access(log)
    assert history.table().where("access_kind = 'base'").count() == expected.count()
    assert counts.table().agg(F.sum("queries")).first()[0] == expected.count()


def _merged_apart(files_of_facts, spark, merge):
    """Files of the facts after one batch and after a second with other orders."""
    now = _shop(spark, edge_tables())
    items = edge_tables()["raw_items"]
    first = items[0][1]
    files = []
    for k, part in enumerate([[i for i in items if i[1] == first], [i for i in items if i[1] != first]]):
        merge(k, _df(spark, "raw_items", part), now)
        files.append(files_of_facts())
    return files


def test_new_items_leave_stored_item_facts_as_they_are(spark, tmp_path):
    store = inc.ItemFactStore(spark, str(tmp_path / "state"), buckets=1)
    before, after = _merged_apart(
        lambda: {f for f in store.table().inputFiles() if "fct_order_items" in f}, spark,
        lambda k, items, now: store.merge(k, items, now["raw_orders"], *(now[c] for c in CATALOGS)),
    )
    assert before and before < after


def test_new_orders_leave_stored_order_facts_as_they_are(spark, tmp_path):
    store = inc.OrderFactStore(spark, str(tmp_path / "state"), buckets=1)

    def merge(k, items, now):
        ids = [r.order_id for r in items.select("order_id").distinct().collect()]
        orders = now["raw_orders"].where(F.col("id").isin(ids))
        store.merge(k, orders, items, *(now[c] for c in CATALOGS))

    before, after = _merged_apart(
        lambda: {f for f in store.order_fact().inputFiles() if "fct_orders" in f}, spark, merge
    )
    assert before and before < after


def test_a_history_looks_for_stored_keys_without_the_driver(spark, tmp_path, monkeypatch):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "query_log.parquet")).limit(20)
    store, plans = inc.query_history_store(spark, str(tmp_path / "qh")), []
    store.merge(0, log)
    monkeypatch.setattr(store, "_write", lambda name, df, *_: plans.append(
        df._jdf.queryExecution().executedPlan().toString()))
    store.merge(1, log)
    assert "LeftAnti" in plans[0] and "Broadcast" not in plans[0]


def test_a_history_works_out_arriving_rows_once(spark, tmp_path):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "query_log.parquet")).limit(20)
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    rows = log.localCheckpoint()
    inc.query_history_store(spark, str(tmp_path / "qh")).merge(0, rows.mapInArrow(counted, rows.schema))
    assert worked_out.value == 20
