"""Landing source extracts in bronze.

Every landed row is stamped with the landing columns the loads rely on:
``ingestion_time`` (when it was stamped), ``ingest_seq`` (landing order;
higher means landed later) and ``source_file`` (the landing file, named
``landing/<feed>/yyyy/MM/dd/<feed>_yyyyMMdd_<tag>.parquet``).  Because loads
take rows strictly newer than their mark, stamps must increase from one
landing to the next; :func:`land_bronze` never stamps below the feed's
newest existing stamp.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.store import from_micros, read_optional, utc_now

LANDING = ("ingestion_time", "ingest_seq", "source_file")


def landing_file(feed: str, day: dt.datetime, tag: str) -> str:
    return f"landing/{feed}/{day:%Y/%m/%d}/{feed}_{day:%Y%m%d}_{tag}.parquet"


def land_bronze(spark: SparkSession, extract: DataFrame, bronze_path: str, feed: str,
                ingested_at: dt.datetime | None = None, tag: str | None = None) -> DataFrame:
    """Append ``extract`` to the feed's bronze folder with landing columns,
    and return the landed rows as read back.  Every landing has a file name of
    its own, also the second of a day, unless ``tag`` names it."""
    business = [c for c in extract.columns if c not in LANDING]
    existing = read_optional(spark, bronze_path, extract.select(
        *business, F.lit(None).cast("timestamp").alias("ingestion_time"),
        F.lit(None).cast("bigint").alias("ingest_seq"),
        F.lit(None).cast("string").alias("source_file")).schema)
    top = existing.agg(F.unix_micros(F.max("ingestion_time")).alias("t"),
                       F.max("ingest_seq").alias("s")).collect()[0]
    stamp = ingested_at or utc_now()
    newest = from_micros(top.t)
    if newest is not None and stamp <= newest:
        stamp = newest + dt.timedelta(microseconds=1)
    first_seq = (top.s + 1) if top.s is not None else 0
    path = landing_file(feed, stamp, tag or uuid.uuid4().hex[:12])
    # Landing order: unique and increasing within the landing (partition
    # index in the high bits), offset past every earlier landing; no task
    # ever needs to see the whole extract.
    landed = (extract.select(*business)
              .withColumn("ingestion_time", F.lit(stamp).cast("timestamp"))
              .withColumn("ingest_seq", F.lit(first_seq) + F.monotonically_increasing_id())
              .withColumn("source_file", F.lit(path)))
    landed.write.mode("append").parquet(bronze_path)
    return spark.read.parquet(bronze_path).where(F.col("source_file") == path)
