"""Incremental maintenance of stored tables from arriving batches.

Each store keeps Parquet tables under one folder on shared storage.  Arriving rows go
to a table partitioned by a key (month or warehouse) and by batch.  A merge
then works out the results of the keys that the batch touches anew, from all rows that
arrived for them, and replaces just their partitions.  Other partitions are neither read
nor written.

Repeating a batch replaces its own partitions with the same rows, so a batch that broke
off, or that comes twice, is simply merged again.  Catalogs and rates are compared with
those of the merge before, and where they changed, the results that depend on them are
worked out anew too.  A store therefore always equals a rebuild from everything seen.

The shop's facts are kept by order instead: a merge adds the facts of the orders it
touches, and says which earlier ones they replace.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import month_start
from martkit.operators import costs, marts, monitoring, staging
from martkit.settings import cut_lineage, path_exists

_HELPERS = ("_filled", "_key", "_batch")


class _Store:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _write(self, name: str, df: DataFrame, key: Column, batch: int, keys: set[str] = frozenset()) -> None:
        """Replace the partitions of ``batch`` for the keys of the rows and for ``keys``.

        A partition of each of ``keys`` gets a filler row besides, so that one without rows
        replaces an earlier one that had some.
        """
        fillers = self.spark.createDataFrame([(k,) for k in sorted({"", *keys})], "_key string")
        rows = df.select("*", F.lit(True).alias("_filled"), _named(key).alias("_key"))
        rows = rows.unionByName(fillers, allowMissingColumns=True).withColumn("_batch", F.lit(batch))
        writer = rows.hint("rebalance", "_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("_key", "_batch").parquet(f"{self.state_dir}/{name}")

    def _arrive(self, name: str, df: DataFrame, key: Column, batch: int) -> set[str]:
        """Add a batch's rows to those that arrived before, and return their keys."""
        self._write(name, df, key, batch)
        return self._keys_of(df, key)

    def _replace(self, name: str, df: DataFrame, key: Column, keys: set[str]) -> None:
        """Replace the results of ``keys``."""
        self._write(name, df, key, 0, keys)

    def _read(self, name: str, keys: set[str] | None = None, but_batch: int | None = None) -> DataFrame | None:
        """Rows of all or some keys, or None if nothing was ever written."""
        if not path_exists(self.spark, f"{self.state_dir}/{name}"):
            return None
        rows = self.spark.read.parquet(f"{self.state_dir}/{name}")
        if keys is not None:
            rows = rows.where(F.col("_key").isin(sorted(keys)))
        if but_batch is not None:
            rows = rows.where(F.col("_batch") != but_batch)
        return rows.where("_filled").drop(*_HELPERS)

    def _keys_of(self, df: DataFrame, key: Column) -> set[str]:
        """Distinct keys of the rows; months, warehouses and buckets are few."""
        return {row[0] for row in df.select(_named(key)).distinct().collect()}

    def _changed(self, name: str, catalog: DataFrame) -> DataFrame | None:
        """Rows that a catalog has gained or lost since the last merge, if there are any."""
        before = self._read(name)
        if before is None:
            return None
        before = before.select(*catalog.columns)
        changes = cut_lineage(catalog.exceptAll(before).union(before.exceptAll(catalog)))
        return None if changes.isEmpty() else changes

    def _remember(self, **catalogs: DataFrame) -> None:
        """Keep the catalogs for the next merge.  This comes last: after a merge that broke
        off, the next one finds the same changes again."""
        for name, catalog in catalogs.items():
            self._replace(name, catalog, F.lit("all"), {_ALL})


def _named(key: Column) -> Column:
    # The letter keeps Spark from reading the folder's name as a number or date.
    return F.concat(F.lit("k"), F.coalesce(key.cast("string"), F.lit("-none")))


_ALL = "kall"


class DailySpendStore(_Store):
    """Daily spend kept current as metering rows arrive, late rows included.

    A merge works out the months of its rows and of changed rates, from all
    distinct rows seen for them.
    """

    def merge(self, batch_id: int, usage: DataFrame, rates: DataFrame) -> None:
        months = self._arrive("usage", usage, month_start("start_time"), batch_id)
        changes = self._changed("rates", rates)
        if changes is not None:
            months |= self._keys_of(changes, month_start("rate_date"))
        spend = monitoring.daily_spend(self._read("usage", months), rates)
        self._replace("daily_spend", spend, month_start("date"), months)
        self._remember(rates=rates)

    def table(self) -> DataFrame | None:
        return self._read("daily_spend")


class WarehouseHistoryStore(_Store):
    """Type-2 warehouse history kept current as snapshots arrive out of order.

    A merge works out the whole history of each warehouse it has snapshots of,
    so a late one can split or join periods anywhere in that warehouse's past.
    """

    def merge(self, batch_id: int, snapshots: DataFrame) -> None:
        touched = self._arrive("snapshots", snapshots, F.col("warehouse_id"), batch_id)
        history = monitoring.warehouse_type2_history(self._read("snapshots", touched))
        self._replace("history", history, F.col("warehouse_id"), touched)

    def table(self) -> DataFrame | None:
        return self._read("history")


class KeyedAppendStore(_Store):
    """Append-only table keyed by ``keys``: a row is added once per key.

    Rows are divided by the month of a time column, and a merge looks for its
    keys in its own months only.  A late row for an old month is still added.
    """

    def __init__(self, spark: SparkSession, state_dir: str, keys: list[str], day_of: str):
        super().__init__(spark, state_dir)
        self.keys = keys
        self.day_of = day_of

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        distinct = rows.dropDuplicates(self.keys).persist()
        try:
            fresh = distinct
            stored = self._read("table", self._keys_of(distinct, month_start(self.day_of)), but_batch=batch_id)
            if stored is not None:
                # Stored keys are shuffled, as a history is too long to pass through the driver.
                known = stored.select(*self.keys).hint("shuffle_hash")
                fresh = distinct.join(known, self.keys, "left_anti").select(*rows.columns)
            self._write("table", fresh, month_start(self.day_of), batch_id)
        finally:
            distinct.unpersist()

    def table(self) -> DataFrame | None:
        return self._read("table")


def query_history_store(spark: SparkSession, state_dir: str) -> KeyedAppendStore:
    """History of the query log, one row per query id."""
    return KeyedAppendStore(spark, state_dir, ["query_id"], "start_time")


def table_access_store(spark: SparkSession, state_dir: str) -> KeyedAppendStore:
    """Flattened base and direct table accesses, one row per (kind, query, table)."""
    return KeyedAppendStore(spark, state_dir, ["access_kind", "query_id", "full_table_name"], "query_start_time")


def flatten_access(access_log: DataFrame) -> DataFrame:
    """Base and direct table accesses of access rows, tagged with their kind."""
    return monitoring.table_access(access_log, "base_objects_accessed", "base").unionByName(
        monitoring.table_access(access_log, "direct_objects_accessed", "direct")
    )


_CATALOGS = ("products", "supplies", "customers", "stores")
_MERGES = "merge string, batch long, prints map<string,string>, copies map<string,string>"


class _ShopStore(_Store):
    """Facts kept as a log of merges.

    A merge writes the rows that arrived and the facts it works out to folders of its
    own, and to ``replaced`` the orders whose earlier facts no longer count.  Its line in
    ``merges`` comes last and makes all of them valid at once, so readers never see half
    a merge, and one that broke off leaves nothing behind but unused files.
    """

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int | None = None):
        """``buckets`` has no effect; callers gave it when facts were stored by buckets."""
        super().__init__(spark, state_dir)

    def _begin(self, batch: int, arrived: dict[str, DataFrame], catalogs: dict[str, DataFrame]) -> bool:
        """Prepare a merge and store its rows; False if it would change nothing.

        That is so if the same rows were merged as this batch before, and no catalog
        has changed since the last merge.
        """
        self.log = self._merges()
        prints = _fingerprints(arrived | catalogs)
        before = next((m for m in reversed(self.log) if m.batch == batch), None)
        last = self.log[-1] if self.log else None
        if before and all(before.prints[n] == prints[n] for n in arrived) and all(last.prints[n] == prints[n] for n in catalogs):
            return False
        self.batch, self.prints, self.catalogs = batch, prints, catalogs
        self.merge_id = f"m{len(self.log):09d}-{uuid.uuid4().hex[:8]}"
        self.stale = [before.merge] if before else []  # an earlier delivery of this batch
        self.others = sorted({m.batch: m.merge for m in self.log if m.batch != batch}.values())
        self.copies = dict(last.copies) if last else {}
        for name, rows in arrived.items():
            self._put(name, rows)
        return True

    def _end(self) -> None:
        for name, catalog in self.catalogs.items():
            if not self.log or self.log[-1].prints[name] != self.prints[name]:
                self._put(name, catalog)
                self.copies[name] = self.merge_id
        line = [(self.merge_id, self.batch, self.prints, self.copies)]
        self.spark.createDataFrame(line, _MERGES).coalesce(1).write.mode("append").parquet(f"{self.state_dir}/merges")

    def _merges(self) -> list:
        path = f"{self.state_dir}/merges"
        if not path_exists(self.spark, path):
            return []
        return sorted(self.spark.read.schema(_MERGES).parquet(path).collect(), key=lambda m: m.merge)

    def _put(self, name: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.state_dir}/{name}/_merge={self.merge_id}")

    def _get(self, name: str, merges: list[str]) -> DataFrame:
        """Rows that some merges wrote, with ``_merge``."""
        folder = f"{self.state_dir}/{name}"
        return self.spark.read.option("basePath", folder).parquet(*[f"{folder}/_merge={m}" for m in merges])

    def _changed_rows(self, name: str) -> DataFrame | None:
        """Rows that a catalog has gained or lost since the last merge, if there are any."""
        if not self.log or self.log[-1].prints[name] == self.prints[name]:
            return None
        now = self.catalogs[name]
        before = self._get(name, [self.copies[name]]).select(*now.columns)
        both = now.withColumn("_n", F.lit(1)).union(before.withColumn("_n", F.lit(-1)))
        return both.groupBy(*now.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").drop("_n")

    def _orders_of_changes(self, items: DataFrame, orders: DataFrame) -> list[DataFrame]:
        """``order_id`` of the orders that use a changed row of a catalog."""
        found = []
        for name, key, facts, by, order_id in (
            ("products", "sku", items, "sku", "order_id"),
            ("supplies", "sku", items, "sku", "order_id"),
            ("customers", "id", orders, "customer", "id"),
            ("stores", "id", orders, "store_id", "id"),
        ):
            changes = self._changed_rows(name)
            if changes is not None:
                changed = changes.select(F.col(key).alias(by))
                found.append(facts.join(changed, by, "left_semi").select(F.col(order_id).alias("order_id")))
        return found

    def _dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        products, supplies, customers, stores = (self.catalogs[name] for name in _CATALOGS)
        latest = costs.latest_supply_costs(staging.stg_supplies(supplies))
        return (
            marts.dim_products(staging.stg_products(products), costs.product_supply_costs(latest), costs_bound=supplies),
            marts.dim_customers(staging.stg_customers(customers)),
            marts.dim_locations(staging.stg_locations(stores)),
        )

    def _bounds(self) -> dict[str, DataFrame]:
        return {"products_bound": self.catalogs["products"], "locations_bound": self.catalogs["stores"]}

    def _valid(self, name: str) -> DataFrame | None:
        """Facts of all merges but those replaced by a later one."""
        merges = [m.merge for m in self._merges()]
        if not merges:
            return None
        rows = self._get(name, merges)
        gone = self._get("replaced", merges).select(F.col("order_id").alias("_order"), F.col("_merge").alias("_since"))
        later = (F.col("order_id") == F.col("_order")) & (F.col("_merge") < F.col("_since"))
        return rows.join(gone, later, "left_anti").drop("_merge")


def _row_hash(df: DataFrame) -> Column:
    # A hash passes over NULLs, so it also gets where they are.
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def _fingerprints(tables: dict[str, DataFrame]) -> dict[str, str]:
    """Number of rows and sum of their hashes of each table, in one job."""

    def one(name: str, df: DataFrame) -> DataFrame:
        total = F.sum(_row_hash(df).cast("decimal(38,0)"))
        return df.agg(F.concat_ws(":", F.count("*"), total).alias("print")).select(F.lit(name), "print")

    return dict(map(tuple, reduce(DataFrame.union, [one(*t) for t in tables.items()]).collect()))


class OrderFactStore(_ShopStore):
    """Item and order facts kept current as orders and items arrive.

    A merge works out its own orders, those of its items, and orders that use a
    changed product, cost, customer or store.  Orders sent again and items
    that come before or after their order therefore end up where they belong.
    """

    def merge(
        self,
        batch_id: int,
        raw_orders: DataFrame,
        raw_items: DataFrame,
        raw_products: DataFrame,
        raw_supplies: DataFrame,
        raw_customers: DataFrame,
        raw_stores: DataFrame,
    ) -> None:
        catalogs = dict(zip(_CATALOGS, (raw_products, raw_supplies, raw_customers, raw_stores)))
        if not self._begin(batch_id, {"orders": raw_orders, "items": raw_items}, catalogs):
            return
        orders, items = (self._get(name, [*self.others, self.merge_id]).drop("_merge") for name in ("orders", "items"))
        replaced = self.spark.createDataFrame([], "order_id string")
        touched_orders = orders
        if self.log:
            own = [self.merge_id, *self.stale]
            touched = [self._get("orders", own).select(F.col("id").alias("order_id")), self._get("items", own).select("order_id")]
            touched = cut_lineage(reduce(DataFrame.union, touched + self._orders_of_changes(items, orders)).distinct())
            items = items.join(touched.hint("shuffle_hash"), "order_id", "left_semi")
            ids = touched.withColumnRenamed("order_id", "id")
            touched_orders = orders.join(ids.hint("shuffle_hash"), "id", "left_semi")
            before = self._get("fct_orders", [m.merge for m in self.log]).select("order_id")
            replaced = touched.join(before.hint("shuffle_hash"), "order_id", "left_semi")
        self._put("replaced", replaced)
        orders, touched_orders = staging.stg_orders(orders), staging.stg_orders(touched_orders)
        items = staging.stg_order_items(items)
        item_fact = marts.fct_order_items(items, touched_orders, *self._dimensions(), **self._bounds())
        self._put("fct_order_items", item_fact)
        # The item facts just written are those of this merge's orders, keys included.
        item_fact = self._get("fct_order_items", [self.merge_id]).drop("_merge")
        self._put("fct_orders", marts.fct_orders(item_fact, orders))
        self._end()

    def item_fact(self) -> DataFrame | None:
        return self._valid("fct_order_items")

    def order_fact(self) -> DataFrame | None:
        return self._valid("fct_orders")


class ItemFactStore(_ShopStore):
    """Item fact kept current as items arrive, each item id once, while orders
    and catalogs are read as they are.

    A merge adds the facts of its new items.  Only for orders that are new or different
    since the last merge, or that use a changed catalog row, it works out all items
    again.  An item whose order comes later appears with the first merge after it.
    """

    def merge(
        self,
        batch_id: int,
        raw_items: DataFrame,
        raw_orders: DataFrame,
        raw_products: DataFrame,
        raw_supplies: DataFrame,
        raw_customers: DataFrame,
        raw_stores: DataFrame,
    ) -> None:
        catalogs = dict(zip(_CATALOGS, (raw_products, raw_supplies, raw_customers, raw_stores)))
        catalogs["order_marks"] = raw_orders.select("id", _row_hash(raw_orders).alias("mark"))
        if not self._begin(batch_id, {"items": raw_items}, catalogs):
            return
        items = self._get("items", [*self.others, self.merge_id]).drop("_merge")
        new = self._get("items", [self.merge_id]).drop("_merge").dropDuplicates(["id"])
        if self.others:
            new = new.join(self._get("items", self.others).select("id").hint("shuffle_hash"), "id", "left_anti")
        changed = self._orders_of_changes(items, raw_orders)
        orders = self._changed_rows("order_marks")
        if orders is not None:
            changed.append(orders.select(F.col("id").alias("order_id")))
        if self.stale:
            changed.append(self._get("items", self.stale).select("order_id"))
        replaced = self.spark.createDataFrame([], "order_id string")
        if changed:
            replaced = cut_lineage(reduce(DataFrame.union, changed).distinct())
            again = items.join(replaced, "order_id", "left_semi").dropDuplicates(["id"])
            new = new.join(replaced, "order_id", "left_anti").unionByName(again)
        self._put("replaced", replaced)
        fact = marts.fct_order_items(
            staging.stg_order_items(new), staging.stg_orders(raw_orders), *self._dimensions(), **self._bounds()
        )
        self._put("fct_order_items", fact)
        self._end()

    def table(self) -> DataFrame | None:
        return self._valid("fct_order_items")


class AccessCountStore(_Store):
    """Daily distinct queries and users per base table, kept current.

    A merge counts the months of its rows again, from the distinct accesses
    seen for them.
    """

    def merge(self, batch_id: int, access_log: DataFrame) -> None:
        rows = (
            monitoring.base_table_access(access_log)
            .select(F.to_date("query_start_time").alias("day"), "full_table_name", "query_id", "user_name")
            .distinct()
        )
        months = self._arrive("accesses", rows, month_start("day"), batch_id)
        counts = self._read("accesses", months).groupBy("day", "full_table_name").agg(
            F.count_distinct("query_id").alias("queries"),
            F.count_distinct("user_name").alias("users"),
        )
        self._replace("counts", counts, month_start("day"), months)

    def table(self) -> DataFrame | None:
        return self._read("counts")
