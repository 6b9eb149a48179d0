"""Session helpers: where jobs keep their checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, frozen start positions and stored tables live there,
    so every executor sees them and they survive executor loss.  The setting is
    read from the session; only a single-machine (``local``) session without
    one gets a fresh temporary folder.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidelog/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def accept_repeated_members(spark: SparkSession) -> None:
    """Let JSON objects repeat a member, whose last value counts; Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of archive on ``total_cores`` cores.

    Scan splits and shuffle partitions target ``partition_bytes`` each (at
    least two waves of tasks), adaptive execution coalesces small shuffle
    partitions and splits skewed ones, and streaming state goes to RocksDB so
    large deduplication state stays off the heap.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
