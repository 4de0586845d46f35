"""Null-free predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions._cols import as_col


def category_flag(c: Column | str, value: str) -> Column:
    """True exactly when the column equals ``value``; NULL gives false, never NULL."""
    return F.coalesce(as_col(c) == F.lit(value), F.lit(False))
