"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round gives a node the smallest component among its neighbours and then that
    component's own, so paths shorten at least by half; rounds end when nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        step = (labels.join(near, F.col("node") == F.col("a"))
                .select("node", F.least("component", "near").alias("next"), F.col("component").alias("was")))
        root = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        moved = stored(step.join(root, "next").select("node", F.least("next", "root").alias("component"), "was"), "components")
        labels = moved.select("node", "component")
        if moved.where("component <> was").isEmpty():
            return labels
