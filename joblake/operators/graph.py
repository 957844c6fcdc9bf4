"""Connected components of an edge list by large-star and small-star steps.

A large-star step links each node's larger neighbours to the smallest node around it, a small-star
step links its smaller neighbours to the smallest of them. Both keep the components, and alternating
them turns every component into a star around its smallest node in a number of rounds that grows with the
logarithm of the component's size, long chains included. Each step's edges are written to the folder
named by `spark.checkpoint.dir`, so a lost executor repeats one step and joins can split hot nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblake.sources.tables import store_step


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _least(edges: DataFrame) -> DataFrame:
    return store_step(edges.groupBy("hi").agg(F.min("lo").alias("least")), "least-neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    least = _least(edges).withColumnRenamed("hi", "lo")
    return store_step(edges.join(least, "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo")).distinct(), "large-star")


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least(edges)
    moved = edges.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return store_step(moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct(), "small-star")


def component_stars(edges: DataFrame) -> DataFrame:
    """(hi, lo): every node of `edges (src, dst)` but the smallest of its component, with that smallest node."""
    edges = store_step(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(), "edges")
    before, state = None, _state(edges)
    while state != before:
        edges = _small_star(_large_star(edges))
        before, state = state, _state(edges)
    return edges


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, component): component is the smallest node of its connected component.

    `nodes` has one column `node`; `edges` has columns `src` and `dst` (any direction).
    """
    stars = component_stars(edges).withColumnRenamed("hi", node)
    return nodes.select(node).distinct().join(stars, node, "left").select(node, F.coalesce("lo", node).alias("component"))
