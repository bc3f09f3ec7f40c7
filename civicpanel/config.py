"""Session settings and the shared folder where jobs keep the tables they write.

Jobs never invent a machine-local scratch folder: written tables go under the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage (HDFS,
an object store, a network mount) on a real cluster.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (a small
# count table becomes a broadcast only after its real size is measured), splits
# skewed join partitions and coalesces tiny shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, app_name: str = "civicpanel", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (for tests and single-machine runs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.driver.memory", "8g")
        # small inputs still spread a shuffle over every core instead of one task
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else set with ``setCheckpointDir``.

    Raises when there is neither: a job that writes tables must know where the
    cluster keeps shared data, and guessing a local folder would break on executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage or call setCheckpointDir"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def input_digest(base_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never collide."""
    place = base_dir.rstrip("/") if ":/" in base_dir else os.path.abspath(base_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """Where a job over ``base_dir`` keeps its table ``table`` (stable across runs)."""
    return f"{shared_dir(spark)}/civicpanel/{input_digest(base_dir)}/{table}"


def new_path(spark: SparkSession, table: str) -> str:
    """A new, never-used folder for a table that only one job reads."""
    return f"{shared_dir(spark)}/civicpanel/{table}/{uuid.uuid4().hex}"


def fresh_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """A new, never-used folder for one run (streaming checkpoints, trial outputs)."""
    return f"{output_path(spark, base_dir, table)}/run-{uuid.uuid4().hex[:12]}"
