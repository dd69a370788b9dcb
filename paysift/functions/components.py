"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder


def _links(links: DataFrame) -> DataFrame:
    """Distinct links, the larger id first."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked id: `id` and `component`, the smallest id it is connected with.

    `links` has the columns `a` and `b`. Each round joins every id's larger neighbours, then its
    smaller ones, to its smallest neighbour. That keeps the components, never adds links, and
    halves long chains, so a chain of n ids takes about log2(n) rounds. It ends when a round
    changes nothing. Every round is written to the shared folder.
    """
    shared_folder(links.sparkSession)
    links, before = _links(links).checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        upward = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        upward = _links(upward)
        smallest = upward.groupBy("a").agg(F.min("b").alias("root"))
        downward = upward.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = _links(downward.union(smallest)).checkpoint()
    return links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("id"), F.col("root").alias("component")).union(
        links.select("b", "b").distinct()
    )
