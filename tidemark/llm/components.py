"""Connected components of a large graph, by alternating star contractions.

Each pass hangs every node's neighbours on the smallest of them, first the
larger neighbours and then the smaller ones, until every component is a star
around its smallest node.  The number of passes grows with the logarithm of the
longest path.  A node with very many neighbours is split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import HOT_ROWS, join_counted, stored


def _hang(edges: DataFrame, nodes: DataFrame, split_rows: int | None) -> DataFrame:
    """Edges with the node that their end is to hang on; with ``split_rows``,
    nodes of more edges are split."""
    if split_rows is None:
        return edges.join(nodes.drop("n"), "node")
    return join_counted(edges, stored(nodes, "smallest"), ["node"], least=split_rows)


def _smallest(edges: DataFrame) -> DataFrame:
    """``node, best, n``: the smallest of each node and its neighbours, and how
    many it has."""
    return edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("best"), F.count(F.lit(1)).alias("n"))


def large_star(edges: DataFrame, split_rows: int | None = None) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    moved = _hang(both.where("other > node"), _smallest(both), split_rows)
    return moved.select(F.col("other").alias("node"), F.col("best").alias("other")).distinct()


def small_star(edges: DataFrame, split_rows: int | None = None) -> DataFrame:
    """Every edge leads from the larger to the smaller node."""
    best = _smallest(edges)
    moved = _hang(edges, best, split_rows).select(F.col("other").alias("node"), F.col("best").alias("other"))
    return moved.unionByName(best.select("node", F.col("best").alias("other"))).where("node <> other").distinct()


def connected_components(edges: DataFrame, split_rows: int = HOT_ROWS) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``node``, ``other``)
    but the smallest of its component.

    Directions, repeated edges, loops and edges with a null end do not matter.
    A node with more than ``split_rows`` edges, and more than a task's share, is
    split.
    """
    mark = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "other")).alias("of"))
    edges = edges.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = stored(edges.distinct(), "edges")
    before, now = None, edges.agg(mark.alias("mark")).first().mark
    while now != before:
        if 2 * now.n > split_rows:
            edges = small_star(stored(large_star(edges, split_rows), "stars"), split_rows)
        else:
            edges = small_star(large_star(edges))
        edges = stored(edges, "edges")
        before, now = now, edges.agg(mark.alias("mark")).first().mark
    return edges.withColumnRenamed("other", "component")
