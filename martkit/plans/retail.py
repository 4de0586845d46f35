"""Retail jobs: staged models, cost rollups, dimensions and facts.

Dimensions and facts are published as silver tables of an environment
(``dev`` by default), replacing the previous version, and returned as read
back from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import costs
from martkit.plans.models import StarSchema
from martkit.sources import publish_table


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).stg_customers


def stg_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).stg_locations


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).stg_order_items


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).stg_orders


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).stg_products


def stg_supplies(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).stg_supplies


def latest_supply_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).latest_supply_costs


def product_supply_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).product_supply_costs


def supply_cost_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.supply_cost_conflicts(StarSchema(spark, source_dir).stg_supplies)


def supply_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.supply_cost_history(StarSchema(spark, source_dir).stg_supplies)


def dim_customers(spark: SparkSession, source_dir: str, env: str = "dev") -> DataFrame:
    return publish_table(StarSchema(spark, source_dir).dim_customers, "dim_customers", "silver", env)


def dim_locations(spark: SparkSession, source_dir: str, env: str = "dev") -> DataFrame:
    return publish_table(StarSchema(spark, source_dir).dim_locations, "dim_locations", "silver", env)


def dim_products(spark: SparkSession, source_dir: str, env: str = "dev") -> DataFrame:
    return publish_table(StarSchema(spark, source_dir).dim_products, "dim_products", "silver", env)


def fct_order_items(spark: SparkSession, source_dir: str, env: str = "dev") -> DataFrame:
    return publish_table(StarSchema(spark, source_dir).fct_order_items, "fct_order_items", "silver", env)


def fct_orders(spark: SparkSession, source_dir: str, env: str = "dev") -> DataFrame:
    return publish_table(StarSchema(spark, source_dir).fct_orders, "fct_orders", "silver", env)
