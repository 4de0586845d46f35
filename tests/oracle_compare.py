"""Compare a Spark job with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

from martkit.plans.oracle import reference_sql

TABLES = (
    "raw_customers", "raw_stores", "raw_products", "raw_supplies", "raw_orders", "raw_items",
    "warehouse_usage", "usage_rates", "query_log", "access_log", "warehouse_snapshots",
    "warehouse_size_rates",
)


def duckdb_rows(name: str, source_dir: str, facts_dir: str) -> list[tuple]:
    """Rows of a job's reference SQL over the tables of ``source_dir`` and the
    item and order fact stored in ``facts_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for fact in ("fct_order_items", "fct_orders"):
        con.execute(f"CREATE VIEW {fact} AS SELECT * FROM read_parquet('{facts_dir}/{fact}/*.parquet')")
    orders = os.path.join(source_dir, "raw_orders.parquet")
    con.execute(
        f"CREATE VIEW raw_orders_positioned AS SELECT * FROM read_parquet('{orders}', file_row_number = true)"
    )
    usage = os.path.join(source_dir, "warehouse_usage.parquet")
    con.execute(f"CREATE VIEW usage_positioned AS SELECT * FROM read_parquet('{usage}', file_row_number = true)")
    return con.execute(reference_sql(name)).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_rows: list[tuple], oracle_rows: list[tuple], rel_tol: float = 1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"column counts differ: {ra} vs {rb}"
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel_tol, abs_tol=1e-6), f"{ra} != {rb}"
            else:
                assert va == vb, f"{ra} != {rb}"
