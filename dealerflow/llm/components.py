"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Links (node, other) with the smallest of the node and its others as ``least``.

    The minimum is taken before the shuffle, and a node with very many links is a
    skewed join, which adaptive execution splits.
    """
    least = links.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("least"))
    return links.join(least, F.col("node") == F.col("of")).select(
        "node", "other", F.least("node", "least").alias("least"))


def component_ids(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest reachable node) for all nodes of ``links``.

    ``links`` has two columns of one orderable type; links to oneself and nulls are
    ignored, so a node may have no row.  Alternates the large-star and small-star
    steps until the links stay the same: then every node hangs on its smallest one.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    edges, before = materialize(edges.distinct()), None
    while True:
        both = edges.union(edges.select("other", "node"))
        large = _nearest(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        down = _nearest(large.distinct())
        small = down.select("node", F.col("least").alias("other")).union(
            down.select(F.col("other").alias("node"), F.col("least").alias("other")))
        edges = materialize(small.where("node != other").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.union(edges.select("other", "other").distinct()).toDF("node", "component")
        before = now
