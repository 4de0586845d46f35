"""Which transformation nodes read which others' tables, and what that reaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.settings import cut_lineage


def table_of(full_name: Column | str) -> Column:
    """The part of a table's full name after its last dot, in lower case."""
    return F.lower(F.substring_index(full_name, ".", -1))


def node_reads(tool: DataFrame, access: DataFrame) -> DataFrame:
    """Direct dependencies: ``upstream``, ``downstream`` and the number of queries of
    ``downstream`` that read the table of ``upstream``, another node.

    ``tool`` are the tool's queries and ``access`` their table accesses.  Names compare
    in lower case, and database and schema do not matter.
    """
    ran = tool.select("query_id", F.lower("dbt_node_name").alias("downstream")).where("downstream IS NOT NULL")
    nodes = ran.select(F.col("downstream").alias("upstream")).distinct()
    read = access.select("query_id", table_of("full_table_name").alias("upstream")).join(nodes, "upstream")
    pairs = read.join(ran, "query_id").where("upstream != downstream").distinct()
    return pairs.groupBy("upstream", "downstream").agg(F.count("*").alias("queries"))


def reachable(edges: DataFrame, source: str, target: str) -> DataFrame:
    """All pairs of different nodes joined by a path along ``edges``, with the fewest
    steps between them as ``distance``.  Cycles are allowed.

    Every pass joins the paths known so far with each other, which doubles the length
    they cover, so the passes grow with the logarithm of the longest shortest path.
    """
    paths = edges.where(F.col(source) != F.col(target)).select(source, target, F.lit(1).alias("distance")).distinct()
    paths, before = cut_lineage(paths), None
    while True:
        onwards = paths.toDF("through", "end", "further")
        longer = paths.join(onwards, F.col(target) == F.col("through")).where(F.col(source) != F.col("end"))
        longer = longer.select(source, F.col("end").alias(target), (F.col("distance") + F.col("further")).alias("distance"))
        paths = cut_lineage(paths.union(longer).groupBy(source, target).agg(F.min("distance").alias("distance")))
        now = paths.agg(F.count("*"), F.sum("distance")).first()
        if now == before:
            return paths
        before = now


def build_and_use(tool: DataFrame, access_log: DataFrame) -> DataFrame:
    """Per node: its own queries, and how often others read its table.

    Any object of an access row counts, read directly or underneath a view.  Accesses of
    the tool itself do not count.  A node that nobody reads has 0 reads and readers.
    """
    built = tool.where("dbt_node_name IS NOT NULL").groupBy(F.col("dbt_node_name").alias("node_name")).agg(
        F.count("*").alias("build_queries"),
        F.sum("total_elapsed_time").alias("build_elapsed_time"),
        F.max("start_time").alias("last_build"),
    )
    objects = F.array_union(
        F.coalesce("direct_objects_accessed.object_name", F.array().cast("array<string>")),
        F.coalesce("base_objects_accessed.object_name", F.array().cast("array<string>")),
    )
    read = (
        access_log.join(tool.select("query_id"), "query_id", "left_anti")
        .select("query_id", "user_name", "query_start_time", F.explode(objects).alias("object_name"))
        .select(table_of("object_name").alias("read_name"), "user_name", "query_id", "query_start_time")
        .distinct()
    )
    # By user first, so that the reads of a very popular table are counted in parts.
    per_user = read.groupBy("read_name", "user_name").agg(
        F.count("*").alias("reads"), F.max("query_start_time").alias("last_read")
    )
    used = per_user.groupBy("read_name").agg(
        F.sum("reads").alias("reads"), F.count("user_name").alias("readers"), F.max("last_read").alias("last_read")
    )
    none = F.lit(0).cast("long")
    return built.join(used, F.lower("node_name") == F.col("read_name"), "left").select(
        *built.columns, F.coalesce("reads", none).alias("reads"), F.coalesce("readers", none).alias("readers"), "last_read"
    )
