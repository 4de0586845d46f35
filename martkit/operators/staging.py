"""Staging projections: rename raw columns, convert cents, derive flags.

Each keeps every input row and changes no text value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import category_flag, cents_to_dollars, surrogate_key, truncate_to_day

# Product types that mark food and drink items.
FOOD_TYPE = "jaffle"
DRINK_TYPE = "beverage"


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))


def stg_locations(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.col("tax_rate"),
        truncate_to_day("opened_at").alias("opened_date"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("order_item_id"),
        F.col("order_id"),
        F.col("sku").alias("product_id"),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """One projection, so the cents columns read the raw values before renaming."""
    return raw.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        F.col("subtotal").alias("subtotal_cents"),
        F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
        cents_to_dollars("subtotal").alias("subtotal"),
        cents_to_dollars("tax_paid").alias("tax_paid"),
        cents_to_dollars("order_total").alias("order_total"),
        truncate_to_day("ordered_at").alias("ordered_at"),
    )


def stg_products(raw: DataFrame, food_type: str = FOOD_TYPE, drink_type: str = DRINK_TYPE) -> DataFrame:
    return raw.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        category_flag("type", food_type).alias("is_food_item"),
        category_flag("type", drink_type).alias("is_drink_item"),
    )


def stg_supplies(raw: DataFrame) -> DataFrame:
    return raw.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
        F.col("effective_at"),
    )
