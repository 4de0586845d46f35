"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    ``links`` has two columns of one orderable type, whose order and repeats
    don't matter; rows with a NULL or two equal ends link nothing.  Returns
    ``node`` and ``component``, without the components' smallest nodes.

    Each pass moves links towards smaller nodes: first every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones.  The
    number of links never grows and the passes needed grow with the logarithm
    of the graph's size.  Minima are combined before each shuffle, so a node
    with very many links is no bottleneck.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct()
    before = None
    while True:
        links = stored(_to_smallest(_over_smallest(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now


def _lowest(links: DataFrame, node: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("lowest"))


def _over_smallest(links: DataFrame) -> DataFrame:
    """Ties the upper end of each link to the smallest neighbour of its lower end."""
    joined = links.join(_lowest(links, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    lowest = _lowest(links, "high")
    others = links.join(lowest, "high").where("low != lowest").select(F.col("low").alias("high"), "lowest")
    return lowest.union(others).select("high", F.col("lowest").alias("low")).distinct()
