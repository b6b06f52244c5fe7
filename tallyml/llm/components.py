"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of an edge (``a``, ``b``).

    ``component`` is the smallest id that can be reached.  Every round links the larger
    neighbours of each node to its smallest neighbour, and then the smaller ones, until each
    component is a star around its smallest id.  Grouped minima are combined inside each task
    first, so a node with very many links is no hot spot for them.
    """
    star = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(lowest, "a")
        linked = small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(lowest.select("a", F.col("m").alias("b"))).distinct()
        following = written(linked, "links")
        # a star forest no longer changes: no centre is linked to anything smaller
        tangled = following.join(following.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        repeated = following.groupBy("a").count().where("count > 1").limit(1).count()
        star = following
        if not tangled and not repeated:
            return star.select(F.col("a").alias("id"), F.col("b").alias("component")) \
                .union(star.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
