"""Where jobs keep their own files.

Jobs that write (stores, quarantines, reports, streaming checkpoints) put
them under a shared folder that every executor can reach: the session's
``spark.checkpoint.dir``.  A local session without that setting gets a
fresh folder of its own; a cluster session must name one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job outputs and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="batchrecon-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/batchrecon/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file://", "").replace("file:", ""), exist_ok=True)
    return path


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared root and read it back.

    What uses the result several times, or after an executor is lost, starts from the files.
    """
    spark = table.sparkSession
    path = f"{fresh_dir(spark, name)}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


PART_ROWS = 1_000_000
# With more parts than spark.shuffle.sort.bypassMergeThreshold, 200, a task that deals rows out first holds all that it reads.
# Parts grow up to LARGE_PART_ROWS before there are more.
DIRECT_PARTS = 200
LARGE_PART_ROWS = 5_000_000


def part_count(rows: DataFrame, part_rows: int | None = None) -> int:
    """Into how many parts to deal ``rows`` so that a task sorts or groups a bounded number of them, however large the table.

    That is about ``part_rows`` (``PART_ROWS`` by default), and up to ``LARGE_PART_ROWS`` in tables of more than
    ``DIRECT_PARTS`` such parts.
    """
    n = rows.count()
    return max(min(-(-n // (part_rows or PART_ROWS)), DIRECT_PARTS), -(-n // LARGE_PART_ROWS)) or 1


# Session settings the jobs are planned for on a large cluster.  Adaptive
# execution re-plans at each shuffle: it merges small shuffle partitions,
# splits skewed join partitions (a branch, card or batch holding a large
# share of the rows) and turns a sort-merge join into a broadcast only when
# the measured side is below its threshold.  Files are read in 256 MB splits.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.shuffle.partitions": "4000",
}


def with_cluster_settings(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` (and any overrides, dots as ``_``) to a session builder."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in overrides.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder
