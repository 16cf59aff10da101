"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` for every id in the columns ``a`` and ``b`` of ``links``.

    ``component`` is one of the component's ids.  Each round points every node at
    the neighbour that comes first in a hashed order and contracts the graph to
    those neighbours, so that long chains shrink by a constant factor a round.
    All steps are joins and aggregates over tables in the shared folder.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = None
    turn = 0
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("id"))
        nearest = both.groupBy("a").agg(F.min(order).alias("first"))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("id"))
        step = stored(nearest.select("a", F.least(own, F.col("first"))["id"].alias("to")), "step")
        if labels is None:
            labels = step.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            moved = step.withColumnRenamed("a", "component")
            labels = stored(labels.join(moved, "component", "left")
                            .select("id", F.coalesce("to", "component").alias("component")), "labels")
        links = stored(links.join(step, "a").select(F.col("to").alias("c"), F.col("b").alias("a"))
                       .join(step, "a").select(F.least("c", "to").alias("a"), F.greatest("c", "to").alias("b"))
                       .where("a != b").distinct(), "links")
        turn += 1
    return labels
