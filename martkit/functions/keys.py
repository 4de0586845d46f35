"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions._cols import as_col


def _encode(c: Column) -> Column:
    # 'N' for NULL, else 'S<length>:<value>': the length prefix makes the
    # concatenation injective even when values contain the separator.
    s = c.cast("string")
    return F.when(s.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("S"), F.char_length(s).cast("string"), F.lit(":"), s)
    )


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex key of one or more columns.

    Equal inputs give equal keys; different inputs (NULLs included) give
    different encodings, so keys differ up to MD5 collisions.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    return F.md5(F.concat_ws("|", *[_encode(as_col(c)) for c in cols]))
