"""Number rows in order, also when all of them belong to one group.

A window over a whole table, or over a group that holds much of it, sorts in one
task.  Here the rows are dealt into ranges of the order, and a count for each
range tells where its numbers start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certlake.session import scratch_dir

#: ``monotonically_increasing_id`` keeps the partition above these bits.
PARTITION_BITS = 33


def number_in_order(rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Number ``rows`` from 0 without gaps in the order of some columns.

    ``order`` takes sort expressions, such as ``F.desc_nulls_last("day")``; plain
    names rise, nulls first.  With ``within``, each combination of those columns'
    values (not null) is numbered anew.  Rows that are equal in all of them
    are numbered in any order.  The sorted rows are stored once, which fixes
    the numbers if executors are lost.
    """
    spark, path = rows.sparkSession, scratch_dir(rows.sparkSession, "numbered")
    keys = [*within, *order]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", PARTITION_BITS))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    shifts = runs.select("_part", *within, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    if not within:  # a row for each written partition
        shifts = F.broadcast(shifts)
    numbered = stored.join(shifts, ["_part", *within])
    return numbered.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))
