"""Connected components of a large undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` with the smallest id that it can reach.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    self-loops do not matter.  Returns ``id`` and ``component`` for the
    vertices that have an edge to another one; no edges give no rows.

    Each pass maps every vertex to its smallest neighbour (or itself) and
    keeps the edges between the images, so a star ends after one pass and a
    long chain after a logarithmic number of them.  All passes are
    aggregates and equi-joins over written tables.
    """
    current = written(_tidy(edges), "component-edges")
    maps: list[DataFrame] = []
    while not current.isEmpty():
        both = current.union(current.select(F.col("b"), F.col("a")))
        lowest = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        step = written(lowest.select("id", F.least("id", "low").alias("to")), "component-map")
        maps.append(step)
        ends_a = step.select(F.col("id").alias("a"), F.col("to").alias("to_a"))
        ends_b = step.select(F.col("id").alias("b"), F.col("to").alias("to_b"))
        moved = current.join(ends_a, "a").join(ends_b, "b")
        current = written(_tidy(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "component-edges")
    if not maps:
        return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = maps.pop()
    while maps:
        later = labels.select(F.col("id").alias("to"), F.col("to").alias("end"))
        labels = maps.pop().join(later, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    return labels.select("id", F.col("to").alias("component"))


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its smaller to its larger end, without self-loops."""
    ends = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ends.distinct()
