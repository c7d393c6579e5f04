"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named after its smallest node.

    Takes edges (a, b) in any direction and returns (node, component). Every
    round hangs each node's larger neighbours, then its smaller ones, under
    the smallest node that it sees. That takes a number of rounds that grows
    with the logarithm of a component's size, and never gathers a node's
    neighbours in one place.
    """

    def hang(links: DataFrame) -> DataFrame:
        """(b, least) for every link (a, b), where `least` is the smallest node linked with a, or a."""
        least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return links.join(least, "a")

    def seen(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, seen(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        larger = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        smaller = hang(larger)
        links = smaller.select("a", F.col("least").alias("b")).union(smaller.where("b != least").select("b", "least")).distinct().checkpoint()
        before, now = now, seen(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
