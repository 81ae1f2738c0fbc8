"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges(src, dst)``.

    Returns ``node, component``.  Each pass takes the smallest label among a
    node's neighbours and then jumps to that label's own label, so the number
    of passes grows with the logarithm of the longest path.  Labels are
    written once per pass: no pass recomputes an earlier one, and both sides
    of each join are plain tables whose heavy keys adaptive execution can
    split.
    """
    arcs = stored(
        edges.select("src", "dst").union(edges.select("dst", "src")).where("src != dst").distinct(), "arcs"
    )
    labels = stored(
        arcs.groupBy(F.col("src").alias("node")).agg(F.min(F.least("src", "dst")).alias("component")), "labels"
    )
    while True:
        near = (
            arcs.join(labels, arcs["dst"] == labels["node"])
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        step = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label")
        )
        up = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        moved = stored(
            step.join(up, "label", "left").select(
                "node", "before", F.least("label", F.coalesce("above", "label")).alias("component")
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
