"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresreg.llm.tables import store_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is
    its smallest reachable node.

    Every round takes the smallest label among a node's neighbours and then
    that label's own label, so labels travel twice as far each time.  Nodes
    without links are not returned.
    """
    both = store_table(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select("b", "a")).distinct(), "links")
    labels = store_table(
        both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("step"))
        root = labels.select(F.col("node").alias("step"), F.col("component").alias("root"))
        moved = store_table(
            step.join(root, "step").select("node", F.least("step", "root").alias("component"),
                                           (F.least("step", "root") < F.col("component")).alias("moved")),
            "labels")
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
