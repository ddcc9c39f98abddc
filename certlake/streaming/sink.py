"""Micro-batch table sink with exactly-once effect and no deletes.

Every attempt at a micro-batch lands in a fresh folder
``<path>/batch_id=<n>/attempt=<id>``; Spark's output committer adds the
``_SUCCESS`` marker when the write is complete.  Spark re-runs a failed batch
over the same input offsets and the same restored state, so every committed
attempt of a batch holds the same rows, and readers take exactly one
committed attempt per batch.  Nothing already written is ever removed.

A long-running stream can be compacted: the batches are folded by the job's
own merge into a snapshot (a new stage-table version that records the last
batch it includes), and readers then combine the snapshot with the newer
batches only, so reading the result does not grow with the stream's age.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.sources import stage

BATCH_COLUMN = "batch_id"
_ATTEMPT = "attempt"
_SNAPSHOT = "_snapshot"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) batch attempt."""
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        target = f"{root}/{BATCH_COLUMN}={batch_id}/{_ATTEMPT}={uuid.uuid4().hex}"
        out.write.mode("errorifexists").parquet(target)

    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), root


def snapshot_through(spark: SparkSession, path: str) -> tuple[int | None, int]:
    """``(version, last batch id)`` of the current snapshot, or ``(None, -1)``."""
    snapshots = f"{path.rstrip('/')}/{_SNAPSHOT}"
    version = stage.current_version(spark, snapshots)
    if version is None:
        return None, -1
    fs, _ = _fs(spark, snapshots)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{snapshots}/v{version:06d}.info"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    last = int(reader.readLine().strip())
    reader.close()
    return version, last


def committed_batches(spark: SparkSession, path: str, after: int = -1) -> list[str]:
    """One committed attempt folder per batch newer than ``after`` (listing only)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    chosen = []
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not batch.isDirectory() or not name.startswith(f"{BATCH_COLUMN}="):
            continue
        if int(name.split("=", 1)[1]) <= after:
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.isDirectory() and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        if attempts:
            chosen.append(attempts[0])
    return chosen


def batch_number(folder: str) -> int:
    """The batch id in the path of one of its attempts."""
    return int(folder.rstrip("/").split(f"{BATCH_COLUMN}=")[1].split("/")[0])


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The snapshot (if any) and every newer batch, with ``batch_id``."""
    version, last = snapshot_through(spark, path)
    frames = []
    if version is not None:
        frames.append(stage.read_stage(spark, f"{path.rstrip('/')}/{_SNAPSHOT}", version))
    folders = committed_batches(spark, path, after=last)
    if folders:
        frames.append(spark.read.option("basePath", path.rstrip("/")).parquet(*folders).drop(_ATTEMPT))
    if not frames:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(None).cast("int"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the snapshot and newer batches into a new snapshot.

    ``merge`` maps the written rows to rows of the same shape (the job's own
    idempotent merge, such as the newest row per key).  Returns the last
    batch id the snapshot includes, or None when there was nothing new.
    """
    _, last = snapshot_through(spark, path)
    newer = committed_batches(spark, path, after=last)
    if not newer:
        return None
    through = max(map(batch_number, newer))
    merged = merge(read_batches(spark, path, schema).drop(BATCH_COLUMN)).withColumn(
        BATCH_COLUMN, F.lit(through).cast("int")
    )
    stage.write_stage(merged, f"{path.rstrip('/')}/{_SNAPSHOT}", info=str(through))
    return through
