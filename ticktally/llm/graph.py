"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.llm.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component.

    ``links`` has the columns a and b. In each round every id takes the smallest label among its
    neighbours and then the label of its label, so long chains shorten quickly. Nothing is collected
    but whether a label changed. Ids without a link don't appear; no links give no rows.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.where("a != b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        offered = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offered"))
        lower = labels.join(offered, "id").select("id", F.least("component", "offered").alias("component"), F.col("component").alias("before"))
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("top"))
        jumped = lower.join(above, "component").select("id", F.least("component", "top").alias("component"), "before")
        jumped = cut_lineage(jumped)
        labels = jumped.select("id", "component")
        if jumped.where("component != before").isEmpty():
            return labels
