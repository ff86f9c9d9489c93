"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import stored


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """For each ``a``, link it and its ``b`` to the smallest of them all.

    The minimum of each node is aggregated first and joined back, so that the
    links of one node may lie in any number of tasks."""
    smallest = stored(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("smallest")), "component-minima")
    return links.join(smallest, "a").select("a", "b", "smallest")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links (a, b)``, where ``component``
    is the smallest id that can be reached.

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours to the smallest of those.  The number of
    rounds grows with the logarithm of the longest path.  A link from an id to
    itself, repeated links and an empty table are fine; nulls are left out.
    """
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links"
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if found == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        links = stored(large.distinct(), "component-links")
        small = _point_to_smallest(links)
        links = stored(
            small.select(F.col("b").alias("a"), F.col("smallest").alias("b"))
            .unionByName(small.select("a", F.col("smallest").alias("b")))
            .filter("a <> b")
            .distinct(),
            "component-links",
        )
