"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node that has a link.

    ``links`` has two columns, a and b, in any order. Every node points to its smallest
    neighbour, pointers are followed to their ends, and the links between what remains go
    to the next round. Rounds read stored tables, so a node with very many links is split
    over tasks.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
            .select("node", F.least("node", "up").alias("up")),
            "link-pointers",
        )
        moved = True
        while moved:
            above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
            jumped = stored(
                up.join(above, "up").select("node", "top", (F.col("top") < F.col("up")).alias("moved")),
                "link-pointers",
            )
            moved = not jumped.where("moved").isEmpty()
            up = jumped.select("node", F.col("top").alias("up"))
        if labels is None:
            labels = up.select("node", F.col("up").alias("component"))
        else:
            next_up = up.select(F.col("node").alias("component"), "up")
            labels = stored(
                labels.join(next_up, "component", "left")
                .select("node", F.coalesce("up", "component").alias("component")),
                "link-labels",
            )
        side = lambda name: up.select(F.col("node").alias(name), F.col("up").alias(f"top_{name}"))
        links = stored(
            links.join(side("a"), "a").join(side("b"), "b").where("top_a <> top_b")
            .select(F.col("top_a").alias("a"), F.col("top_b").alias("b")).distinct(),
            "links",
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
