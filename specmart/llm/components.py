"""Connected components of links between long ids, by repeated hooking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Alternates between linking every id's larger neighbours to its smallest
    neighbour and every smaller one likewise, until the links are stars around
    the smallest id. That takes a number of rounds that grows with the logarithm
    of the number of ids. Repeated links and links to itself do no harm.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        # a's neighbours are linked to the smallest of them and a.
        both = edges if not larger else edges.unionByName(
            edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hooked = both.join(least, "a")
        if larger:
            kept = hooked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            kept = hooked.where("b < a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
                .unionByName(least.select("a", F.col("least").alias("b")))
        return kept.where("a != b").distinct()

    edges = materialize(links.select(F.greatest("a", "b").cast("long").alias("a"),
                                     F.least("a", "b").cast("long").alias("b")).where("a != b").distinct())
    state = None
    while True:
        edges = materialize(star(star(edges, larger=True), larger=False))
        new_state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
