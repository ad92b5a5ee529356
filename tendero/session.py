"""Session settings and shared storage locations.

Derived tables, checkpoints and stream progress go under the folder the
cluster names in ``spark.checkpoint.dir`` so that every executor sees them
and they outlive a lost executor. A fresh sub-folder is taken per run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; applied by build_session and by ensure_settings.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps written as INT64 micros keep min/max statistics usable for skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Compressed bytes that one task takes from a shuffle.
TASK_BYTES = "12m"
# Compressed bytes of stored files that one task reads.
SCAN_BYTES = "16m"
# Compressed bytes of stored tables for which a shuffle gets one more part.
PART_BYTES = 8 * 2**20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tendero") -> SparkSession:
    """Session for local runs and tests; a cluster passes its own session."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_settings(spark: SparkSession) -> None:
    """Apply the write-side settings the layout jobs depend on."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def keep_tasks_small(spark: SparkSession, stored_bytes: int = 0) -> None:
    """Bound the rows that one task sorts, joins or compares in memory, for jobs over tables of ``stored_bytes``.

    Spark joins shuffled parts up to a size in compressed bytes. Rows of ids and amounts are some twenty times as large
    in memory, so a task of the usual 64 MB takes one to two GB there. It only joins parts and never cuts them, so
    their number has to grow with the tables. Scans are cut up as well, since many jobs count and compare the rows
    of a file before they are shuffled.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored_bytes // PART_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names in ``spark.checkpoint.dir``.

    A local session that names none gets a private folder. On a cluster every machine would
    see a folder of its own there, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tendero-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/tendero/{name}-{uuid.uuid4().hex[:12]}"
