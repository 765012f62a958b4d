"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts with its own id as label.  Each round sends labels both
ways along the edges, keeps the smallest label seen, and then jumps each
label to its own label (pointer jumping), which shortens long chains
geometrically.  Labels are checkpointed every round so the plan does not
grow with the number of rounds; only one number (the count of changed
labels) reaches the Spark driver per round.  The result labels every node
with the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.session import use_checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` -> ``(id, component)``."""
    spark = nodes.sparkSession
    use_checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        sent = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        )
        own = labels.select("id", "label", F.col("label").alias("old"))
        best = own.unionByName(sent).groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        hop = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
            F.col("a.old").alias("old"),
        )
        new = hop.checkpoint()
        changed = new.filter(F.col("label") != F.col("old")).count()
        labels = new.drop("old")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
