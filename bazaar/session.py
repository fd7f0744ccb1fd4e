"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage; only a local session without one gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every session of this package wants: adaptive execution to coalesce
# small shuffles and split skewed join partitions, streaming state kept in
# RocksDB (off-heap, spills to local disk, checkpointed incrementally) because
# exact distinct counts keep one state row per order, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "bazaar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package defaults.

    The number of shuffle partitions is the cluster's own setting unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context). When
    none is set and the session is local, a fresh temporary folder is created
    and registered; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    local_dir = tempfile.mkdtemp(prefix="bazaar-checkpoint-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows (for example ranks
    derived from a sampled range partitioning) even if tasks are retried.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


# Target size of one range slice (a task's share of a ranked table).
SLICE_BYTES = 256 * 1024 * 1024


def slices_for(df: DataFrame) -> int:
    """Number of range slices for ``df``: its size over ``SLICE_BYTES``, but no
    fewer than the shuffle partitions.

    The planner's estimate is an upper bound, often far too high after a join or
    without statistics. Where it asks for more slices, the rows are counted.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimate <= floor * SLICE_BYTES:
        return floor
    return max(floor, -(-df.count() * df._jdf.schema().defaultSize() // SLICE_BYTES))
