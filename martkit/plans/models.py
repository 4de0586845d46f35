"""The star schema as one lazily built set of models over a source location.

Each model is computed at most once per :class:`StarSchema` and shared by
every job that reads it, so a report that needs both facts has one scan per
source and Spark can reuse the common exchanges.  With ``publish_env`` the
dimensions and facts are written as silver tables of that environment as
they are first needed, and everything downstream reads the written tables,
which cuts the lineage at each of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import costs, marts, staging
from martkit.settings import shuffle_partitions
from martkit.sources import SourceSet, publish_table


class StarSchema:
    def __init__(self, spark: SparkSession, source_dir: str, publish_env: str | None = None):
        self.spark = spark
        self.sources = SourceSet(spark, source_dir)
        self.publish_env = publish_env

    def _silver(self, name: str, df: DataFrame, bucket_column: str | None = None) -> DataFrame:
        if self.publish_env is None:
            return df
        bucket = (shuffle_partitions(self.spark), bucket_column) if bucket_column else None
        return publish_table(df, name, "silver", self.publish_env, bucket_by=bucket)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.sources["raw_customers"])

    @cached_property
    def stg_locations(self) -> DataFrame:
        return staging.stg_locations(self.sources["raw_stores"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.sources["raw_items"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.sources["raw_orders"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.sources["raw_products"])

    @cached_property
    def stg_supplies(self) -> DataFrame:
        return staging.stg_supplies(self.sources["raw_supplies"])

    # cost rollup
    @cached_property
    def latest_supply_costs(self) -> DataFrame:
        return costs.latest_supply_costs(self.stg_supplies)

    @cached_property
    def product_supply_costs(self) -> DataFrame:
        return costs.product_supply_costs(self.latest_supply_costs)

    # dimensions and facts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._silver("dim_customers", marts.dim_customers(self.stg_customers))

    @cached_property
    def dim_locations(self) -> DataFrame:
        return self._silver("dim_locations", marts.dim_locations(self.stg_locations))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._silver(
            "dim_products",
            marts.dim_products(self.stg_products, self.product_supply_costs, costs_bound=self.sources.rows("raw_supplies")),
        )

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._silver(
            "fct_order_items",
            marts.fct_order_items(
                self.stg_order_items, self.stg_orders, self.dim_products, self.dim_customers, self.dim_locations,
                products_bound=self.sources.rows("raw_products"), locations_bound=self.sources.rows("raw_stores"),
            ),
            bucket_column="order_id",
        )

    @cached_property
    def fct_orders(self) -> DataFrame:
        if self.publish_env is not None:
            # Built from the published item fact, as the nightly build does.
            return self._silver("fct_orders", marts.fct_orders(self.fct_order_items, self.stg_orders, items_by_order=True))
        return marts.fct_orders_from_sources(
            self.stg_order_items, self.stg_orders, self.dim_products, self.dim_customers, self.dim_locations,
            products_bound=self.sources.rows("raw_products"), locations_bound=self.sources.rows("raw_stores"),
        )
