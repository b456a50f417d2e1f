"""Connected components of links between 64-bit keys, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); root is the smallest node it can reach.

    Alternates two steps until the links stop changing: every node passes its
    smallest neighbour on to its larger neighbours, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest chain, and the
    number of links never grows. Each round is a written table.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a <> b").distinct(), "component-links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        to_larger = (both.join(least, "a").filter("b > a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = to_larger.groupBy("a").agg(F.min("b").alias("m"))
        to_smaller = to_larger.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = saved(to_smaller.select("e.*").filter("a <> b").distinct(), "component-links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number and fingerprint of the links; equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
