"""Intermediate tables under the session's shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.session import scratch_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Up to so many ids go to all executors, so that the texts and sets they name
#: needn't be shuffled to be found; that takes an executor some 100 MB.
SENT_IDS = 4_000_000

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bytes of rows that Spark hands to Python at once.  A batch is held several times, in
#: the JVM and in Python, and workers keep the memory that their largest one took.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """From now on, hand this session's rows to Python in batches of ``BATCH_BYTES``."""
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once and read it back.

    That cuts the lineage on storage that outlives executors.  Spark may drop
    the shuffle files behind the table as soon as it is written.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def sent(ids: DataFrame) -> DataFrame:
    """The stored table ``ids``, to be sent to all executors by a join unless it is too long."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing is left to read them."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
