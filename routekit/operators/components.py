"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.session import shared_dir


def _signature(links: DataFrame):
    """Count and hash sum of the links: equal for equal sets, whatever their order."""
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row.n, row.h


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node, as (node, component): the least node reachable.

    Alternates two contractions: each ties neighbours to the least node next
    to them, which halves paths, so even a long chain needs few rounds.  It
    stops when the links no longer change, and has no limit on rounds.  Every
    round is joins and map-side combined minima over the links; a node with
    very many links is one row in the minima, and Spark splits its share of
    the joins.  Rounds are checkpointed in the cluster's shared folder.  Links
    with a NULL end, and those of a node to itself, say nothing and are left out.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.col(left).alias("a"), F.col(right).alias("b"))
             .where("a <> b").distinct().checkpoint(eager=True))
    before = _signature(links)
    while before[0]:
        links = _small_star(_large_star(links)).where("a <> b").distinct().checkpoint(eager=True)
        after = _signature(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
