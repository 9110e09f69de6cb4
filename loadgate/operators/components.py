"""Connected components of a link table, in a number of rounds logarithmic in the longest chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two columns of one integer type, one row per undirected link;
    repeated links, links to oneself and rows with a null are harmless. Returns
    ``(node, component)``, one row per id that occurs in a link between two
    different ids; an empty link table gives an empty result.

    Each round every node moves onto the neighbour that comes first in that
    round's hash order and the links move along, so a constant share of the
    remaining nodes disappears per round whatever the shape of the graph, and the
    loop ends when no link is left. Links and labels stay in Spark.
    """
    a, b = links.columns[:2]
    edges = materialize(
        links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    both = _both_ways(edges)
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct()
    turn = 0
    while not edges.isEmpty():
        first = _both_ways(edges).groupBy("a").agg(
            F.min(_ranked("b", turn)).alias("near"), F.min(_ranked("a", turn)).alias("own")
        )
        moves = materialize(first.select(F.col("a").alias("from"), F.least("near", "own")["id"].alias("to")))
        edges = materialize(_moved(_moved(edges, moves, "a"), moves, "b").where("a <> b")
                            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        labels = _moved(labels, moves, "at")
        turn += 1
        if turn % 3 == 0:
            labels = materialize(labels)
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")


def _ranked(column: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.col(column), F.lit(turn)).alias("rank"), F.col(column).alias("id"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select("b", "a"))


def _moved(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by the place its value moved to (unchanged when it did not move)."""
    target: Column = F.coalesce("to", F.col(column)).alias(column)
    return df.join(moves, F.col(column) == F.col("from"), "left").select(
        *[target if c == column else F.col(c) for c in df.columns]
    )
