"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that later steps don't compute it again."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``, both long).

    A component is named by its smallest node. Each round hands the smallest label over every
    link and then replaces a label by its own label, so chains shrink by half or more; every
    round's labels are written, not collected.
    """
    both = stored(links.union(links.select("b", "a")).where("a != b").distinct().toDF("node", "other"), "links")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        heard = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("heard"))
        lower = labels.join(heard, "node").select("node", F.col("component").alias("before"), F.least("component", "heard").alias("component"))
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        jumped = lower.join(parents, "component").select("node", F.least("component", "above").alias("component"), "before")
        labels = stored(jumped, "labels")
        if not labels.where("component != before").take(1):
            return labels.select("node", "component")
        labels = labels.select("node", "component")
