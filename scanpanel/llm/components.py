"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is the smallest node reachable.

    Every round moves each node to its smallest neighbour and renames the
    links after it, so the links shrink until none is left; the smallest node
    of a component never moves.  Labels stay in tables, never on the driver.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = staged(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("to")),
            "moves",
        )
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            renamed = moves.select(F.col("node").alias("component"), "to")
            labels = labels.join(renamed, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        for side in ("a", "b"):
            renamed = moves.select(F.col("node").alias(side), F.col("to").alias("to_" + side))
            edges = edges.join(renamed, side)
        edges = staged(edges.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(), "links")
    if labels is None:
        labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return staged(labels, "components")
