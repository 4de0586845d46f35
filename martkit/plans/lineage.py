"""Jobs on the dependencies between transformation nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import lineage
from martkit.plans.monitoring import UsageModels


def downstream_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every node that depends on another one's table, directly or through others,
    with the fewest steps between them, to see what a change or failure reaches."""
    models = UsageModels(spark, source_dir)
    edges = lineage.cut_lineage(lineage.node_reads(models.tool_queries, models.base_table_access))
    return lineage.reachable(edges, "upstream", "downstream").join(edges, ["upstream", "downstream"], "left").select(
        "upstream", "downstream", "distance", F.coalesce("queries", F.lit(0).cast("long")).alias("direct_queries")
    )


def model_build_and_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each node costs to build against how much others read its table, to
    retire models that nobody uses."""
    models = UsageModels(spark, source_dir)
    return lineage.build_and_use(models.tool_queries, models.sources["access_log"])
