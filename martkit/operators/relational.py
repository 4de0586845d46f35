"""Generic relational operators: top-1 per key, type-2 periods, as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.settings import bounded_broadcast


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``, which must end in a tie-break.

    Written as ``row_number() == 1`` so that Spark plans a partial
    per-partition top-1 (WindowGroupLimit) before the shuffle: each map task
    sends at most one row per key, so a hot key cannot flood one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def lookup_keys(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Attach surrogate keys by natural key: for each ``(dim, natural, key)``
    left-join ``dim``'s (natural, key) pairs on ``natural``.

    A miss keeps the row with a NULL key; a natural key repeated in the
    dimension repeats the row, as the join semantics require.
    """
    out = df
    for dim, natural, key in lookups:
        out = out.join(dim.select(natural, key), natural, "left")
    return out


def _changed(cols: Sequence[str], w) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return F.lag(F.lit(1)).over(w).isNull() | cond


def type2_periods(
    versions: DataFrame,
    keys: Sequence[str],
    ts: str,
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Turn one row per (key, ts) into half-open validity periods.

    A period starts at a key's first version and wherever a tracked column
    differs from the previous version's (NULL equal to NULL); a return to an
    earlier state starts a new period.  ``valid_to`` is the next period's
    start, NULL for the last one, and ``is_current`` marks the open period.
    ``versions`` must hold at most one row per (key, ts).
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    starts = versions.withColumn("_start", _changed(tracked, w)).where("_start")
    w2 = Window.partitionBy(*keys).orderBy(ts)
    return starts.select(
        *[F.col(k) for k in keys],
        *[F.col(c) for c in tracked],
        F.col(ts).alias(valid_from),
        F.lead(ts).over(w2).alias(valid_to),
    ).withColumn("is_current", F.col(valid_to).isNull())


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    broadcast_right: bool = True,
) -> DataFrame:
    """Attach to each left row the right row of equal ``by`` with the latest
    ``right_time`` at or before ``left_time``; no such row gives NULLs.

    ``right`` (one row per (by, right_time)) is turned into intervals
    ``[right_time, next right_time)``.  Closed intervals are expanded to every
    calendar day they touch and equi-joined on (by, day), so each left row
    meets only the few intervals of its own day, however many rows share one
    ``by`` value; the open last interval per key is joined on ``by`` alone.
    Every left row is kept exactly once.
    """
    w = Window.partitionBy(by).orderBy(right_time)
    iv = right.select(
        F.col(by).alias("_by"),
        F.col(right_time).alias("_from"),
        F.lead(right_time).over(w).alias("_to"),
        *[F.col(c).alias(f"_r_{c}") for c in right_cols],
    )
    closed = iv.where(F.col("_to").isNotNull()).withColumn(
        "_day", F.explode(F.sequence(F.to_date("_from"), F.to_date("_to")))
    )
    open_end = iv.where(F.col("_to").isNull())
    if broadcast_right:
        closed, open_end = bounded_broadcast(closed), bounded_broadcast(open_end, bound_by=right)
    l = left.withColumn("_lday", F.to_date(left_time)).withColumn("_lts", F.col(left_time))
    l_closed = l.join(
        closed,
        (l[by] == closed["_by"])
        & (l["_lday"] == closed["_day"])
        & (l["_lts"] >= closed["_from"])
        & (l["_lts"] < closed["_to"]),
        "left",
    ).select(l["*"], *[closed[f"_r_{c}"].alias(f"_c_{c}") for c in right_cols])
    joined = l_closed.join(
        open_end,
        (l_closed[by] == open_end["_by"]) & (l_closed["_lts"] >= open_end["_from"]),
        "left",
    )
    out = [F.coalesce(F.col(f"_c_{c}"), F.col(f"_r_{c}")).alias(c) for c in right_cols]
    # A row matches a closed interval or the open one, never both.
    return joined.select(*[l_closed[c] for c in left.columns], *out)
