"""Connected components of a table of links, by joins on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.sources.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that links (``a``, ``b``) lead to, for every node with a link.

    Each round takes over the smallest label among the neighbours, then the label of
    that label, so that long chains shrink quickly.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        seen = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("best"))
        heads = labels.select(F.col("node").alias("best"), F.col("label").alias("next"))
        new = stored(seen.join(heads, "best", "left").select(
            "node", F.least("best", F.coalesce("next", "best")).alias("new"), "label"), "labels")
        labels = new.select("node", F.col("new").alias("label"))
        if new.where("new <> label").isEmpty():
            return labels
