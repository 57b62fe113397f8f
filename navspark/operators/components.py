"""Connected components of an undirected graph given as an edge table.

Alternating star contraction: each pass replaces the edges of every node by a
star around its smallest neighbour, first towards larger nodes, then towards
smaller ones.  The number of passes grows with the logarithm of the longest
path, and no pass ever holds the neighbours of a node in one task: minima are
partial aggregates, and the join that spreads them may be split when one node
has very many neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of it and its neighbours ``b``.

    The key is rebuilt by an expression, so that a join on it gets a shuffle of
    its own, which adaptive execution can split where one node is hot.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return smallest.select(F.expr("a + 0").alias("a"), F.least("a", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_neighbour_minimum(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = down.join(_neighbour_minimum(down), "a")
    return (
        joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        .where("a <> b")
        .distinct()
    )


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for every node that has an edge to another one.

    ``edges`` has two integer columns, the ends of each edge; loops,
    repeated and NULL edges are ignored.  ``component`` is the smallest node
    reachable.  ``store`` saves a DataFrame where all executors can read it and
    returns the saved rows; it is called once a pass to cut lineage.  Passes go
    on until one changes nothing.
    """
    a, b = edges.columns
    links = store(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a <> b")
        .distinct()
    )
    state = _fingerprint(links)
    while True:
        links = store(_small_star(_large_star(links)))
        now = _fingerprint(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash of the edges, equal for equal edge sets."""
    mixed = F.xxhash64("a", "b")
    row = links.agg(
        F.count("*"),
        F.bit_xor(mixed),
        F.sum(F.shiftrightunsigned(mixed, 40)),
    ).first()
    return tuple(row)
