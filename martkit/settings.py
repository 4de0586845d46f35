"""Storage locations and size guards shared by all jobs.

Published tables live under the session's warehouse directory; state that
only serves to cut lineage or to resume incremental and streaming work lives
under the session's checkpoint directory (``spark.checkpoint.dir``), which a
cluster points at shared storage.
"""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a join side may hold to be broadcast; the broadcast sides are narrow
# projections of catalogs (a few short columns), so this stays well under a
# hundred megabytes.
DEFAULT_BROADCAST_ROWS = 1_000_000


def cluster_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of Parquet on
    ``total_cores`` executor cores.

    Shuffle partitions are sized so one partition holds about
    ``target_partition_bytes`` of the largest input (and at least three
    waves of tasks), adaptive execution merges small partitions and splits
    skewed ones at run time, and scans split files into partitions of the
    same target size.  Apply the result when building the session.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.session.timeZone": "UTC",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of the session's shuffles.  A table with as many buckets is written
    with one file for each after a shuffle by the same key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of published tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and resumable state.

    Uses ``spark.checkpoint.dir`` as the cluster names it.  Only when it is
    unset (a bare local session) does it fall back to a folder under the
    warehouse directory and register that as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` worked out once and kept under the checkpoint root, for loops whose plans
    would grow with every pass."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


_BOUND_CHECKS: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    A limited count stops after ``max_rows + 1`` rows, so the check stays
    cheap on a large input; the answer is remembered for the frame object.
    """
    memo = _BOUND_CHECKS.setdefault(df, {})
    if max_rows not in memo:
        memo[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return memo[max_rows]


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound_by: DataFrame | int | None = None
) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    ``bound_by`` may give a known upper bound of ``df``'s row count, or a
    frame with at least as many rows (such as the raw catalog a dimension is
    built from), which is cheaper to count.  Beyond the bound the frame is
    returned unchanged and the planner keeps a shuffled join.
    """
    if isinstance(bound_by, int):
        small = bound_by <= max_rows
    else:
        small = at_most_rows(bound_by if bound_by is not None else df, max_rows)
    return F.broadcast(df) if small else df


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_signature(spark: SparkSession, path: str) -> tuple | None:
    """(entries, total bytes, latest modification) of a file or of a folder's
    direct children, or None when the path does not exist.  Any rewrite of
    the data changes it."""
    hpath, fs = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    statuses = fs.listStatus(hpath)
    return (
        len(statuses),
        sum(st.getLen() for st in statuses),
        max((st.getModificationTime() for st in statuses), default=0),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the session's file system."""
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))
