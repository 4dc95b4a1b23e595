"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.spread import spread_join
from cohortlens.session import materialize

#: Nodes whose smallest neighbours are sent to every task.  Beyond them, rows are shuffled by node.
SENT_NODES = 250_000


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of an edge but the roots.

    ``edges`` has two long columns.  Each round first ties every node's larger neighbours to its
    smallest, then its smaller ones, until only stars remain; the number of rounds grows
    with the logarithm of the longest path.  A node with many neighbours is spread over tasks.
    """
    a, b = edges.columns
    edges = materialize(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("n"))
        # In a star around its smallest node, only that node has several neighbours.
        nodes, open_nodes = least.agg(F.count("*"), F.count_if((F.col("n") > 1) & (F.col("low") < F.col("u")))).first()
        if not open_nodes:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        few = nodes <= SENT_NODES
        large = _with_low(both, least.select("u", F.least("u", "low").alias("low")), few).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        if not few:
            large = materialize(large, "edges")
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = _with_low(large, least, few).select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges = materialize(small.union(least).distinct(), "edges")


def _with_low(edges: DataFrame, least: DataFrame, few: bool) -> DataFrame:
    """``edges`` with the ``low`` of their ``u``."""
    return edges.join(F.broadcast(least), "u") if few else spread_join(edges, least, "u")
