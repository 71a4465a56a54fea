"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    Each pass joins every node's larger neighbours, then its smaller ones, to
    the smallest node next to it, until every component is one star around its
    smallest node.  Passes only aggregate minima and join on nodes, and each is
    stored, so a node with very many links needs no task of its own and a lost
    executor repeats one pass at most.
    """
    edges = stored(_tidy(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _tidy(_hung(both, both.filter("v > u")))
        edges = stored(_tidy(_hung(edges, edges).union(edges.groupBy("u").agg(F.min("v").alias("v")))), "stars")
        if (now := _state(edges)) == state:
            break
        state = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _hung(around: DataFrame, moved: DataFrame) -> DataFrame:
    """The ``moved`` neighbours of each node, linked to the smallest node around it."""
    least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return moved.join(least, "u").select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.filter("u > v").distinct()


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
