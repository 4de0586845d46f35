"""Dimensions and facts of the retail star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import margin_percent, surrogate_key
from martkit.operators.relational import lookup_keys
from martkit.settings import bounded_broadcast

ITEM_FACT_COLUMNS = (
    "customer_sk", "location_sk", "product_sk", "order_item_id", "order_id", "product_id",
    "customer_id", "location_id", "order_date", "product_name", "product_type", "unit_price",
    "unit_supply_cost", "revenue_per_item", "cost_per_item", "profit_per_item",
    "profit_margin_percent",
)

ORDER_FACT_COLUMNS = (
    "customer_sk", "location_sk", "order_id", "customer_id", "location_id", "order_date",
    "order_total_revenue", "order_subtotal", "order_tax", "item_count", "calculated_revenue",
    "total_supply_cost", "total_profit", "profit_margin_percent", "avg_item_profit_margin_percent",
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Staged customers with a key of customer_id; repeated ids stay repeated."""
    return customers.select(surrogate_key("customer_id").alias("customer_sk"), "*")


def dim_locations(locations: DataFrame) -> DataFrame:
    return locations.select(surrogate_key("location_id").alias("location_sk"), "*")


def dim_products(products: DataFrame, costs: DataFrame, costs_bound: DataFrame | int | None = None) -> DataFrame:
    """Products with current unit cost (0 when missing), unit profit and margin.

    ``costs_bound`` bounds the cost rollup's rows (the supply rows, as a count
    or a frame), used to prove it small enough to broadcast.
    """
    joined = products.join(bounded_broadcast(costs, bound_by=costs_bound), "product_id", "left")
    cost = F.coalesce(F.col("total_supply_cost"), F.lit(0).cast("decimal(26,2)")).cast("decimal(26,2)")
    profit = (F.col("product_price") - cost).cast("decimal(27,2)")
    return joined.select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id", "product_name", "product_type", "product_description", "product_price",
        "is_food_item", "is_drink_item",
        cost.alias("supply_cost"),
        profit.alias("profit_per_unit"),
        margin_percent(profit, F.col("product_price")).alias("profit_margin_percent"),
    )


def fct_order_items(
    items: DataFrame,
    orders: DataFrame,
    dim_products_df: DataFrame,
    dim_customers_df: DataFrame,
    dim_locations_df: DataFrame,
    products_bound: DataFrame | int | None = None,
    locations_bound: DataFrame | int | None = None,
) -> DataFrame:
    """One row per sold unit with its order, product, current cost and keys.

    Items inner-join orders and products (orphans and unknown skus drop);
    customer, location and product keys are left matches (a miss gives a NULL
    key, a repeated dimension row multiplies).  Product rows are unique per
    sku, so the product dimension, which carries price and current cost,
    serves both the product match and the product key.

    Plan: customers and locations attach to orders first, at order grain, so
    the item rows shuffle only once (on order_id); the small product and
    location catalogs are broadcast behind a row-count bound, which also keeps
    a hot sku or store from concentrating in one task.  ``products_bound`` and
    ``locations_bound`` bound the dimensions' rows (the raw catalogs' row
    counts, or the catalogs themselves), counted instead of the built
    dimensions.
    """
    loc = bounded_broadcast(dim_locations_df.select("location_id", "location_sk"), bound_by=locations_bound)
    orders_keyed = lookup_keys(
        orders.select("order_id", "customer_id", "location_id", F.col("ordered_at").alias("order_date")),
        [(dim_customers_df, "customer_id", "customer_sk"), (loc, "location_id", "location_sk")],
    )
    prod = bounded_broadcast(
        dim_products_df.select(
            "product_id", "product_sk", "product_name", "product_type", "product_price", "supply_cost"
        ),
        bound_by=products_bound,
    )
    joined = items.select("order_item_id", "order_id", "product_id").join(
        orders_keyed, "order_id", "inner"
    ).join(prod, "product_id", "inner")
    profit = (F.col("product_price") - F.col("supply_cost")).cast("decimal(27,2)")
    return joined.select(
        "customer_sk", "location_sk", "product_sk", "order_item_id", "order_id", "product_id",
        "customer_id", "location_id", "order_date", "product_name", "product_type",
        F.col("product_price").alias("unit_price"),
        F.col("supply_cost").alias("unit_supply_cost"),
        F.col("product_price").alias("revenue_per_item"),
        F.col("supply_cost").alias("cost_per_item"),
        profit.alias("profit_per_item"),
        margin_percent(profit, F.col("product_price")).alias("profit_margin_percent"),
    )


def fct_orders(item_fact: DataFrame, orders: DataFrame, items_by_order: bool = False) -> DataFrame:
    """Per order version: header amounts, item count, item revenue, cost,
    profit, ratio-of-sums margin and mean item margin.

    Defined over every pair of an item-fact row and an order row of the same
    order_id, grouped by the item row's (order_id, customer_id, location_id,
    order_date) and the order row's three amounts.  A pair group's sums are
    the item group's sums times the number of identical order rows, and its
    means equal the item group's means, so the item fact is reduced to one
    row per item group before it meets the order rows: the join runs at
    order grain instead of pair grain.  The dimension keys depend only on the
    natural ids, so they are grouping columns rather than string maxima.

    Items and orders are each shuffled once, by order_id, which serves both
    groupings and the join.  ``items_by_order`` says that the item fact is a table
    bucketed on order_id, whose rows then stay where they are.
    """
    group = ["order_id", "customer_id", "location_id", "order_date", "customer_sk", "location_sk"]
    sums = ["revenue_per_item", "cost_per_item", "profit_per_item", "profit_margin_percent"]
    item_rows = item_fact.select(*group, "order_item_id", *sums)
    if not items_by_order:
        item_rows = item_rows.repartition("order_id")
    per_item = item_rows.groupBy(*group, "order_item_id").agg(
        F.sum("revenue_per_item").alias("_rev"),
        F.sum("cost_per_item").alias("_cost"),
        F.sum("profit_per_item").alias("_profit"),
        F.sum("profit_margin_percent").alias("_msum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_group = per_item.groupBy(*group).agg(
        F.count("order_item_id").alias("item_count"),
        F.sum("_rev").alias("_rev"),
        F.sum("_cost").alias("_cost"),
        F.sum("_profit").alias("_profit"),
        F.sum("_msum").alias("_msum"),
        F.sum("_rows").alias("_rows"),
    )
    order_rows = orders.select("order_id", "order_total", "subtotal", "tax_paid").repartition("order_id")
    versions = order_rows.groupBy(
        "order_id",
        F.col("order_total").alias("order_total_revenue"),
        F.col("subtotal").alias("order_subtotal"),
        F.col("tax_paid").alias("order_tax"),
    ).agg(F.count(F.lit(1)).alias("_copies"))
    joined = per_group.join(versions, "order_id", "inner")
    copies = F.col("_copies").cast("decimal(20,0)")
    revenue = (F.col("_rev") * copies).cast("decimal(26,2)")
    cost = (F.col("_cost") * copies).cast("decimal(36,2)")
    profit = (F.col("_profit") * copies).cast("decimal(37,2)")
    return joined.select(
        "customer_sk", "location_sk", "order_id", "customer_id", "location_id", "order_date",
        "order_total_revenue", "order_subtotal", "order_tax",
        F.col("item_count").cast("bigint").alias("item_count"),
        revenue.alias("calculated_revenue"),
        cost.alias("total_supply_cost"),
        profit.alias("total_profit"),
        margin_percent(profit, revenue).alias("profit_margin_percent"),
        (F.col("_msum") / F.col("_rows")).alias("avg_item_profit_margin_percent"),
    )


def fct_orders_from_sources(
    items: DataFrame,
    orders: DataFrame,
    dim_products_df: DataFrame,
    dim_customers_df: DataFrame,
    dim_locations_df: DataFrame,
    products_bound: DataFrame | int | None = None,
    locations_bound: DataFrame | int | None = None,
) -> DataFrame:
    """The order fact computed without materialising item-fact rows.

    Equal to ``fct_orders(fct_order_items(...), orders)``.  For one order, an
    item-fact group (its version attributes) holds every priced item row
    times ``w`` matching (version, customer, location) rows, and each pair
    group adds a factor ``m``, the number of order rows with that group's
    amounts.  So every sum is the order's item sum times ``w * m``, the item
    count is the order's distinct item ids, and the mean item margin is the
    order's mean over item rows.  Items reduce to one row per order with a
    two-level aggregate that combines on the map side (a very large order
    never lands whole in one task), and all joins run at order grain.
    """
    prod = bounded_broadcast(
        dim_products_df.select("product_id", "product_price", "supply_cost"), bound_by=products_bound
    )
    profit = (F.col("product_price") - F.col("supply_cost")).cast("decimal(27,2)")
    priced = items.select("order_item_id", "order_id", "product_id").join(prod, "product_id", "inner").select(
        "order_id", "order_item_id",
        F.col("product_price").alias("_rev"), F.col("supply_cost").alias("_cost"), profit.alias("_profit"),
        margin_percent(profit, F.col("product_price")).alias("_margin"),
    )
    per_item = priced.groupBy("order_id", "order_item_id").agg(
        F.sum("_rev").alias("_rev"), F.sum("_cost").alias("_cost"), F.sum("_profit").alias("_profit"),
        F.sum("_margin").alias("_msum"), F.count(F.lit(1)).alias("_rows"),
    )
    per_order = per_item.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        F.sum("_rev").alias("_rev"), F.sum("_cost").alias("_cost"), F.sum("_profit").alias("_profit"),
        F.sum("_msum").alias("_msum"), F.sum("_rows").alias("_rows"),
    )
    loc = bounded_broadcast(dim_locations_df.select("location_id", "location_sk"), bound_by=locations_bound)
    groups = (
        lookup_keys(
            orders.select("order_id", "customer_id", "location_id", F.col("ordered_at").alias("order_date")),
            [(dim_customers_df, "customer_id", "customer_sk"), (loc, "location_id", "location_sk")],
        )
        .groupBy("order_id", "customer_id", "location_id", "order_date", "customer_sk", "location_sk")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    versions = orders.groupBy(
        "order_id",
        F.col("order_total").alias("order_total_revenue"),
        F.col("subtotal").alias("order_subtotal"),
        F.col("tax_paid").alias("order_tax"),
    ).agg(F.count(F.lit(1)).alias("_m"))
    joined = per_order.join(groups, "order_id").join(versions, "order_id")
    factor = (F.col("_w") * F.col("_m")).cast("decimal(20,0)")
    revenue = (F.col("_rev") * factor).cast("decimal(26,2)")
    cost = (F.col("_cost") * factor).cast("decimal(36,2)")
    total_profit = (F.col("_profit") * factor).cast("decimal(37,2)")
    return joined.select(
        "customer_sk", "location_sk", "order_id", "customer_id", "location_id", "order_date",
        "order_total_revenue", "order_subtotal", "order_tax",
        F.col("item_count").cast("bigint").alias("item_count"),
        revenue.alias("calculated_revenue"),
        cost.alias("total_supply_cost"),
        total_profit.alias("total_profit"),
        margin_percent(total_profit, revenue).alias("profit_margin_percent"),
        (F.col("_msum") / F.col("_rows")).alias("avg_item_profit_margin_percent"),
    )
