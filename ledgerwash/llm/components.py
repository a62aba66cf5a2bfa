"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b): its component's label, as columns node and label.

    Each pass maps every node to the smallest node next to it and replaces the
    ends of all links by what they map to, until no link joins two nodes.  Node
    keys are hashes, so each pass removes a constant share of the nodes and the
    number of passes grows with the logarithm of the longest chain.  Empty
    links give an empty table; repeated links and loops change nothing.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
        steps.append(step)
        mapped = edges.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
        edges = stored(mapped.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = steps[0]
    for step in steps[1:]:
        labels = labels.join(step.toDF("label", "next"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return labels
