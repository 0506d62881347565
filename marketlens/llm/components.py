"""Connected components of a link table, in rounds of joins over the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, or only the smaller) to its least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = both.join(least, "a")
    moved = near.where("b > a") if larger_only else near
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the least node that links lead to, for every node in ``links`` (a, b).

    Alternates the two star steps until nothing moves, which takes about log(nodes) rounds. Links of
    a node to itself and repeated links change nothing; a node without other links is absent.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        links = materialize(_to_least(_to_least(links, larger_only=True), larger_only=False))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
