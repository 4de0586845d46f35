"""Publishing models as tables or views in an environment's layer.

A layer (``bronze``, ``silver``, ``gold``, ``audit``) of an environment
(``dev``, ``prd``) is a catalog database named ``<env>_<layer>``.  Tables are
Parquet folders under the warehouse directory, registered as external tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martkit.settings import warehouse_root

ENVIRONMENTS = ("dev", "prd")


def layer_database(layer: str, env: str | None = None) -> str:
    """Database of a layer; without an environment the layer name is used as is."""
    return f"{env}_{layer}" if env else layer


def table_location(spark: SparkSession, name: str, layer: str, env: str | None = None) -> str:
    return f"{warehouse_root(spark)}/{layer_database(layer, env)}.db/{name}"


def _ensure_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def publish_table(
    df: DataFrame,
    name: str,
    layer: str,
    env: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> DataFrame:
    """Fully replace table ``name`` in the layer and return it as read back.

    The rows are written to a folder of their own under a passing name, and only
    a complete table takes the old one's place in the catalog.  So the old rows
    stay readable while the new ones are written and if that fails, and a model
    may read the table it replaces.  Folders of replaced tables are left for the
    warehouse's own retention to remove.

    ``bucket_by=(n, column)`` hash-buckets the table into ``n`` buckets on
    ``column`` and records that in the catalog, so joins and aggregations on
    that column read it already partitioned and do not shuffle it.  Files are
    compressed with zstd, as ids and keys hardly shrink without an entropy coder.
    """
    spark = df.sparkSession
    db = layer_database(layer, env)
    _ensure_database(spark, db)
    version = uuid.uuid4().hex[:12]
    location, passing = f"{table_location(spark, name, layer, env)}/{version}", f"`{db}`.`{name}__{version}`"
    writer = df.write.format("parquet").option("path", location).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1])
    writer.saveAsTable(passing)
    if spark.catalog.tableExists(f"{db}.{name}"):
        kind = spark.catalog.getTable(f"{db}.{name}").tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} `{db}`.`{name}`")
    spark.sql(f"ALTER TABLE {passing} RENAME TO `{db}`.`{name}`")
    return spark.table(f"`{db}`.`{name}`")


def publish_view(
    spark: SparkSession, text: str | DataFrame, name: str, layer: str, env: str | None = None
) -> DataFrame:
    """Store a view with its SQL text, replacing a view or table of that name.

    Its rows are worked out whenever it is read, by any session on the catalog.
    ``text`` must name relations that other sessions can see too.  A frame has no SQL
    text to store, so it becomes a view of this session only, ``<database>__<name>``.
    """
    db = layer_database(layer, env)
    if isinstance(text, DataFrame):
        text.createOrReplaceTempView(f"{db}__{name}")
        return spark.table(f"`{db}__{name}`")
    _ensure_database(spark, db)
    if spark.catalog.tableExists(f"{db}.{name}") and spark.catalog.getTable(f"{db}.{name}").tableType != "VIEW":
        spark.sql(f"DROP TABLE `{db}`.`{name}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {text}")
    return spark.table(f"`{db}`.`{name}`")
