"""Spark session defaults and the shared folder for durable intermediate data."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: naive local times are read in UTC so that
# date arithmetic never shifts, and adaptive execution re-plans joins and
# partition counts from the sizes it measures at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for a cluster run over ``input_bytes`` of Parquet.

    Scans split files into ``partition_bytes`` pieces; the first shuffle gets
    enough partitions for pieces of that size (at least two waves of the
    cores, at most 100,000), and adaptive execution merges small ones and
    splits skewed ones at run time.
    """
    partitions = min(100_000, max(2 * total_cores, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; the value set on the
    SparkContext wins.  Only when neither is set (local runs and tests) a fresh
    folder is made and registered, so every later call in the session agrees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(configured)
    spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where jobs over ``data_dir`` keep the tables they write, under the shared checkpoint folder.

    Outputs of different input folders never mix: each gets its own subfolder.
    """
    tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return scratch_path(spark, "outputs", tag, *parts)
