"""Comparison of two versions of a table, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import surrogate_key


def _is_plain(kind: str) -> bool:
    """Whether different values of a type always differ as text."""
    return not kind.startswith(("array", "struct", "map", "binary", "variant"))


def compare_tables(left: DataFrame, right: DataFrame | None) -> DataFrame:
    """One row with ``left_rows``, ``right_rows``, ``only_left`` and ``only_right``.

    Equal rows are paired one to one, and the last two columns count those left over.
    NULL equals NULL, text compares exactly and doubles to six decimals.  Tables whose
    columns differ in name, order or type have no equal rows.  ``right=None`` stands
    for ``left`` itself, whose rows are only counted.

    Both tables are added up by row, with equal rows combined before the shuffle, so
    many copies of one row cost no more than one.  An MD5 key of its plain columns stands
    for each row there, so wide rows cost no more than narrow ones.
    """
    if right is None:
        n, none = F.count("*"), F.lit(0).cast("long")
        return left.agg(n.alias("left_rows"), n.alias("right_rows"), none.alias("only_left"), none.alias("only_right"))

    def side(df: DataFrame, left_: int, right_: int) -> DataFrame:
        if left.dtypes != right.dtypes:
            values = [F.lit(left_)]
        else:
            # Adding zero turns -0.0 into 0.0, which it equals.
            plain = [
                F.round(f"`{name}`", 6) + F.lit(0.0) if kind in ("double", "float") else F.col(f"`{name}`")
                for name, kind in df.dtypes if _is_plain(kind)
            ]
            values = [F.unhex(surrogate_key(*plain))] if plain else []
            values += [F.col(f"`{name}`") for name, kind in df.dtypes if not _is_plain(kind)]
        return df.select(*values, F.lit(left_), F.lit(right_)).toDF(*map(str, range(len(values))), "left_", "right_")

    rows = side(left, 1, 0).union(side(right, 0, 1))
    per_row = rows.groupBy(*rows.columns[:-2]).agg(F.sum("left_").alias("left_"), F.sum("right_").alias("right_"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_row.agg(
        total(F.col("left_")).alias("left_rows"),
        total(F.col("right_")).alias("right_rows"),
        total(F.greatest(F.col("left_") - F.col("right_"), F.lit(0))).alias("only_left"),
        total(F.greatest(F.col("right_") - F.col("left_"), F.lit(0))).alias("only_right"),
    )
