"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.frames import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and ``component``. Each round, every node takes
    the smallest label among its neighbours and then its label's own label, so chains shorten quickly. Labels are
    written to the shared folder after every round; nothing is gathered on the driver.
    """
    ways = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    ways = stored(ways, "links")
    labels = stored(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = ways.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        heads = labels.select(F.col("node").alias("component"), F.col("component").alias("head"))
        jumped = closer.join(heads, "component", "left").select("node", "old", F.least("component", "head").alias("component"))
        jumped = stored(jumped, "labels")
        labels = jumped.select("node", "component")
        if jumped.where("old != component").isEmpty():
            return labels
