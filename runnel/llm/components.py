"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every end of the links (``a``, ``b``), the
    component being its least node.

    Every round gives each node the least label among its neighbours' and then
    the label of that label, so paths halve; rounds end when nothing changes.
    Labels are written to the shared scratch folder after every round, which
    keeps lineage short and survives lost executors.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("lower"),
            F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("next"))
        after = stored(lower.join(jump, "lower").select(
            "node", F.least("lower", "next").alias("component"), "old"))
        if after.where("component != old").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
