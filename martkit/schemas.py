"""Declared schemas of the raw sources.

Every source is read with these names and types; a missing column or a
column of another type is an error, never a silent cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _B = T.StringType(), T.LongType(), T.BooleanType()
_TS = T.TimestampNTZType()
_MONEY_RATE = T.DecimalType(6, 4)
_AMOUNT = T.DecimalType(38, 9)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_OBJECTS = T.ArrayType(_schema(("object_name", _S), ("object_domain", _S), ("object_id", _L)))

RAW_CUSTOMERS = _schema(("id", _S), ("name", _S))
RAW_STORES = _schema(("id", _S), ("name", _S), ("opened_at", _TS), ("tax_rate", _MONEY_RATE))
RAW_PRODUCTS = _schema(("sku", _S), ("name", _S), ("type", _S), ("price", _L), ("description", _S))
RAW_SUPPLIES = _schema(
    ("id", _S), ("name", _S), ("cost", _L), ("perishable", _B), ("sku", _S), ("effective_at", _TS)
)
RAW_ORDERS = _schema(
    ("id", _S), ("store_id", _S), ("customer", _S), ("subtotal", _L), ("tax_paid", _L),
    ("order_total", _L), ("ordered_at", _TS),
)
RAW_ITEMS = _schema(("id", _S), ("order_id", _S), ("sku", _S))

WAREHOUSE_USAGE = _schema(
    ("start_time", _TS), ("end_time", _TS), ("service", _S), ("usage_type", _S),
    ("storage_type", _S), ("warehouse_id", _L), ("warehouse_name", _S), ("database_name", _S),
    ("usage", _AMOUNT),
)
USAGE_RATES = _schema(
    ("rate_date", T.DateType()), ("service", _S), ("usage_rate", _AMOUNT), ("usage_unit", _S),
    ("currency", _S),
)
QUERY_LOG = _schema(
    ("query_id", _S), ("query_text", _S), ("query_tag", _S), ("query_type", _S),
    ("database_name", _S), ("schema_name", _S), ("user_name", _S), ("role_name", _S),
    ("warehouse_id", _L), ("warehouse_name", _S), ("warehouse_size", _S),
    ("execution_status", _S), ("start_time", _TS), ("end_time", _TS),
    ("total_elapsed_time", _L), ("bytes_scanned", _L), ("credits_used_cloud_services", _AMOUNT),
)
ACCESS_LOG = _schema(
    ("query_id", _S), ("query_start_time", _TS), ("user_name", _S),
    ("direct_objects_accessed", _OBJECTS), ("base_objects_accessed", _OBJECTS),
)
WAREHOUSE_SNAPSHOTS = _schema(
    ("warehouse_id", _L), ("snapshot_at", _TS), ("warehouse_name", _S), ("warehouse_size", _S),
    ("warehouse_type", _S),
)
WAREHOUSE_SIZE_RATES = _schema(
    ("warehouse_size", _S), ("warehouse_type", _S), ("credits_per_hour", _AMOUNT)
)

SHOP_SOURCES: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_stores": RAW_STORES,
    "raw_products": RAW_PRODUCTS,
    "raw_supplies": RAW_SUPPLIES,
    "raw_orders": RAW_ORDERS,
    "raw_items": RAW_ITEMS,
}

USAGE_SOURCES: dict[str, T.StructType] = {
    "warehouse_usage": WAREHOUSE_USAGE,
    "usage_rates": USAGE_RATES,
    "query_log": QUERY_LOG,
    "access_log": ACCESS_LOG,
    "warehouse_snapshots": WAREHOUSE_SNAPSHOTS,
    "warehouse_size_rates": WAREHOUSE_SIZE_RATES,
}

ALL_SOURCES: dict[str, T.StructType] = {**SHOP_SOURCES, **USAGE_SOURCES}
