"""Session settings the jobs rely on, and where they may write.

Timestamps are compared and parsed in UTC, whatever the session default was.
Jobs write only under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A union that promises its inputs' partitioning can lose it when the running plan is
    # adapted, and a join that relied on it then fails.
    "spark.sql.unionOutputPartitioning": "false",
}
#: A scan task sorts its rows to reduce them by key, and Parquet unfolds to many times its
#: size, so tasks read at most this much, or less if the session says so.
SCAN_BYTES = 32 << 20
SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
#: Shuffles start with this many partitions at least, and Spark joins small ones into tasks of
#: its advisory size.  With few, the memory to sort a task's share grows with the input.
SHUFFLE_PARTITIONS = 200
SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Landed files have a folder each.  By default Spark starts a task for every folder that it
#: lists, which takes far longer than the listing; a few per core keep all cores busy.
LISTING_TASKS_PER_CORE = 2
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def prepare(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if size_in_bytes(spark.conf.get(SCAN_SETTING)) > SCAN_BYTES:
        spark.conf.set(SCAN_SETTING, str(SCAN_BYTES))
    spark.conf.set(SHUFFLE_SETTING, str(max(
        SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    spark.conf.set(LISTING_SETTING, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    return spark


def size_in_bytes(setting: str) -> int:
    """A size as Spark's settings state it, such as ``128m``, ``64KB`` or ``1024``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, for an
    intermediate several later actions use: they then read these rows
    instead of recomputing them, and the lineage back to the sources is cut
    (a lost executor costs a re-read, not a recomputation)."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's tables, under the shared folder."""
    return f"{shared_folder(spark)}/lakeshore/{label}-{uuid.uuid4().hex[:12]}"
