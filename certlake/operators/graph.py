"""Connected components of keys linked through shared values.

Keys and the values that link them form a bipartite graph.  Every key
starts with itself as label; each round a value takes the smallest label of
its keys, each key the smallest label of its values, and then the label of
its label (pointer jumping, which shortens long chains quickly).  Labels
only decrease and stay inside their component, so when a round changes
nothing every key carries the smallest key of its component.

One value may link most of the keys.  Grouped minimums aggregate partially
before each shuffle, so they don't mind; but a join can only spread such a
value over several tasks if Spark shuffles both of its sides for the join
itself, and a grouped side is already dealt by its key.  Grouped sides are
therefore stored under the session's checkpoint folder and read back, which
also keeps the plan short and limits what a lost executor repeats to a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certlake.session import scratch_dir


def _stored(frame: DataFrame) -> DataFrame:
    path = scratch_dir(frame.sparkSession, "graph")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def connected_keys(links: DataFrame, key: str, via: str) -> DataFrame:
    """``(key, group_id)``: the smallest key connected to each key.

    ``links`` holds ``(key, via)`` rows; rows with a null ``via`` still
    contribute their key (alone, unless linked otherwise).  Null keys are
    ignored.
    """
    keyed = links.select(key, via).where(F.col(key).isNotNull())
    edges = _stored(keyed.where(F.col(via).isNotNull()).distinct())
    labels = _stored(keyed.select(key).distinct().withColumn("label", F.col(key)))
    while True:
        via_label = _stored(edges.join(labels, key).groupBy(via).agg(F.min("label").alias("via_label")))
        candidate = edges.join(via_label, via).groupBy(key).agg(F.min("via_label").alias("candidate"))
        step = _stored(
            labels.join(candidate, key, "left").select(
                key,
                F.col("label").alias("previous"),
                F.least("label", F.coalesce("candidate", "label")).alias("label"),
            )
        )
        parent = step.select(F.col(key).alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = _stored(
            step.join(parent, step["label"] == parent["_parent"], "left").select(
                key,
                "previous",
                F.least("label", F.coalesce("_parent_label", "label")).alias("label"),
            )
        )
        labels = jumped.select(key, "label")
        if jumped.where(F.col("label") != F.col("previous")).isEmpty():
            return labels.withColumnRenamed("label", "group_id")


def with_group_size(groups: DataFrame, group: str = "group_id", size: str = "group_size") -> DataFrame:
    """Add the number of rows sharing each group, also if one holds most rows."""
    sizes = _stored(groups.groupBy(group).agg(F.count(F.lit(1)).alias(size)))
    return groups.join(sizes, group)
