"""Session settings shared by the jobs.

Jobs never pick a machine-local folder on a cluster: durable intermediate
tables go under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STAGE_CONF = "certlake.stage.dir"

# Settings that suit the jobs at scale.  Adaptive execution re-plans joins
# from measured sizes, coalesces small shuffle partitions and splits skewed
# ones (one property can hold a large share of all certificates).  Shuffle
# partitions start high and are coalesced toward the advisory size, so one
# setting serves small and very large inputs.  Scan splits of 256 MB keep
# tasks few without making them large.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` (then ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without one gets a fresh folder of its own; on a
    cluster the setting is required, because a local temporary folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="certlake-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def stage_dir(spark: SparkSession) -> str:
    """Root folder of the raw, clean and published stage tables.

    ``certlake.stage.dir`` when set, else a ``certlake-stage`` folder under
    the checkpoint folder.
    """
    configured = spark.conf.get(STAGE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/certlake-stage"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
