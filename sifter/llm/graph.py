"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.session import store


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``links`` (a, b): root is its smallest reachable node.

    Alternates between hanging each node's larger neighbours and its smaller
    neighbours on the smallest one, until every component is a star. A node's
    neighbours are never gathered in one place: only their minimum is.
    """
    edges = _pointing_down(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    edges = store(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = _pointing_down(both.where("v > u").join(least, "u").select("v", "m"))
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u")
        edges = store(
            _pointing_down(smaller.select("v", "m").union(smallest.select("u", "m"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def _pointing_down(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (u, v) with u > v, whichever way round they came."""
    a, b = (F.col(c) for c in pairs.columns)
    return pairs.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
