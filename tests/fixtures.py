"""Small hand-built shop tables with known answers, written as Parquet."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from martkit import schemas

D = dt.datetime


def edge_tables(repeat_item: bool = False) -> dict[str, list[tuple]]:
    """One customer and one store; products with NULL type, NULL and zero
    prices; two cost versions of one supply; an order of an unknown
    customer; an order without items; an unknown sku and an orphan item."""
    items = [
        ("i1", "o1", "A"), ("i2", "o1", "A"), ("i3", "o1", "B"), ("i4", "o2", "Z"),
        ("i5", "o1", "X"), ("i6", "oX", "A"),
    ]
    if repeat_item:
        items.append(("i1", "o1", "A"))
    return {
        "raw_customers": [("c1", "Ann")],
        "raw_stores": [("l1", "Main ", D(2020, 1, 1, 9, 30), __import__("decimal").Decimal("0.0600"))],
        "raw_products": [
            ("A", "jam jaffle", "jaffle", 1000, "jam, butter"),
            ("B", "flat white", "beverage", 400, None),
            ("Z", "mystery", None, 0, "free"),
            ("N", "unpriced", "beverage", None, "tbd "),
            ("F", "water", "beverage", 200, "still"),
        ],
        "raw_supplies": [
            ("s1", "jam", 300, False, "A", D(2023, 1, 1)),
            ("s1", "jam", 150, False, "A", D(2023, 6, 1)),
            ("s2", "bread", 50, True, "A", D(2023, 1, 1)),
            ("s1", "jam", 500, False, "B", D(2023, 1, 1)),
        ],
        "raw_orders": [
            ("o1", "l1", "c1", 2400, 144, 2544, D(2024, 1, 7, 23, 59, 59)),
            ("o2", "l1", "cX", 0, 0, 0, D(2024, 1, 8, 0, 0, 0)),
            ("o3", "l1", "c1", 500, 30, 531, D(2024, 1, 9, 12, 0, 0)),
        ],
        "raw_items": items,
    }


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.ALL_SOURCES[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
