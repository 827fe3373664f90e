"""Monitoring of loads, runs and landed files.

``feeds`` is always a mapping from source name to its bronze DataFrame.
Queries over several feeds project each to the few columns they need and
union them, so one aggregation (with map-side partials) serves all feeds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.incremental import any_null, up_to_watermark
from lakeshore.operators.sequence import next_event_after
from lakeshore.plans.control import current_marks, effective_marks
from lakeshore.plans.entities import SPECS
from lakeshore.plans.silver import silver_table


def _landing(feeds: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("source_name"), "source_file", "ingestion_time")
             for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_row_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """``source_name, file_path, row_count, first_ingestion_time,
    last_ingestion_time`` for every landed file."""
    return (_landing(feeds).groupBy("source_name", F.col("source_file").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("ingestion_time").alias("first_ingestion_time"),
                 F.max("ingestion_time").alias("last_ingestion_time")))


def current_watermarks(control: DataFrame) -> DataFrame:
    return current_marks(control)


def track_files(feeds: Mapping[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Landed files with no ledger entry for their source."""
    loaded = ledger.select("source_name", "file_path").distinct()
    return file_row_counts(feeds).join(loaded, ["source_name", "file_path"], "left_anti")


def file_row_reconciliation(feeds: Mapping[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Ledger entries whose recorded row count differs from the rows present."""
    entries = ledger.select("source_name", "file_path", "row_count", "run_id").distinct()
    actual = file_row_counts(feeds).select("source_name", "file_path",
                                           F.col("row_count").alias("actual_rows"))
    joined = entries.join(actual, ["source_name", "file_path"], "left")
    return (joined.withColumn("actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("bigint"))
            .where(F.col("row_count") != F.col("actual_rows"))
            .select("source_name", "file_path", F.col("row_count").alias("recorded_rows"),
                    "actual_rows", "run_id"))


def _with_marks(rows: DataFrame, control: DataFrame, sources: list[str]) -> DataFrame:
    # One row per source: a bounded broadcast.
    return rows.join(F.broadcast(effective_marks(control, sources)), "source_name")


def late_rows_skipped(feeds: Mapping[str, DataFrame], control: DataFrame,
                      ledger: DataFrame) -> DataFrame:
    """Rows at or below their source's mark in files no load recorded."""
    loaded = ledger.select("source_name", F.col("file_path").alias("source_file")).distinct()
    rows = _with_marks(_landing(feeds), control, list(feeds))
    # Most of bronze is at or below the mark, so files are summed up first.
    files = (rows.where(F.col("ingestion_time") <= F.col("current_mark"))
             .groupBy("source_name", "source_file")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("ingestion_time").alias("oldest"),
                  F.max("ingestion_time").alias("newest")))
    return (files.join(loaded, ["source_name", "source_file"], "left_anti")
            .groupBy("source_name")
            .agg(F.sum("rows").alias("late_rows"), F.count("source_file").alias("late_files"),
                 F.min("oldest").alias("oldest_ingestion_time"),
                 F.max("newest").alias("newest_ingestion_time")))


def watermark_lag(feeds: Mapping[str, DataFrame], control: DataFrame) -> DataFrame:
    """One row per source, also for a feed that has no rows yet."""
    landed = (_with_marks(_landing(feeds), control, list(feeds)).groupBy("source_name")
              .agg(F.max("ingestion_time").alias("newest_ingestion_time"),
                   F.count_if(F.col("ingestion_time") > F.col("current_mark")).alias("waiting")))
    per = effective_marks(control, list(feeds)).join(landed, "source_name", "left").withColumn(
        "waiting_rows", F.coalesce("waiting", F.lit(0)))
    lag = (F.unix_micros("newest_ingestion_time") - F.unix_micros("current_mark")) / F.lit(3.6e9)
    return per.select("source_name", "current_mark", "newest_ingestion_time", "waiting_rows",
                      F.greatest(lag, F.lit(0.0)).cast("double").alias("lag_hours"))


def silver_freshness(feeds: Mapping[str, DataFrame], marks: Mapping[str, dt.datetime]) -> DataFrame:
    """Per source, the newest ingestion time in its silver table as loaded up to its mark,
    against the newest landed."""
    def one(source: str, df: DataFrame) -> DataFrame:
        silver = silver_table(up_to_watermark(df, marks[source]), SPECS[source], None,
                              ["ingestion_time"])
        never = F.lit(None).cast("timestamp")
        stamps = silver.select(F.col("ingestion_time").alias("loaded"), never.alias("landed")).unionByName(
            df.select(never.alias("loaded"), F.col("ingestion_time").alias("landed")))
        return stamps.agg(F.max("loaded").alias("newest_loaded"), F.max("landed").alias("newest_landed")
                          ).select(F.lit(source).alias("source_name"), "*")

    behind = (F.unix_micros("newest_landed") - F.unix_micros("newest_loaded")) / F.lit(3.6e9)
    return reduce(DataFrame.unionByName, [one(s, df) for s, df in feeds.items()]).withColumn(
        "hours_behind", behind.cast("double"))


def _key_columns(source: str) -> list[str]:
    return list(SPECS[source].keys)


def landing_volume_by_day(feeds: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in feeds.items():
        keys = _key_columns(name)
        trimmed = [F.trim(F.col(k)) for k in keys] + [F.lit("")] * (2 - len(keys))
        parts.append(df.select(
            F.lit(name).alias("source_name"),
            F.to_date("ingestion_time").alias("landing_date"),
            F.struct(trimmed[0].alias("k1"), trimmed[1].alias("k2")).alias("_key"),
            any_null(keys).alias("_null_key"),
            "source_file"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("source_name", "landing_date")
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.countDistinct(F.when(~F.col("_null_key"), F.col("_key"))).alias("distinct_keys"),
                 F.countDistinct("source_file").alias("files"),
                 F.count_if("_null_key").alias("null_key_rows")))


# -- run audit ---------------------------------------------------------------

def _status(c: str = "status") -> Column:
    return F.lower(F.col(c))


def run_summary(audit: DataFrame) -> DataFrame:
    events = audit.distinct()
    st = _status()
    out = events.groupBy("run_id").agg(
        F.max("source_name").alias("source_name"),
        F.max("pipeline_name").alias("pipeline_name"),
        F.min(F.when(st == "started", F.col("event_time"))).alias("started_at"),
        F.max(F.when(st.isin("success", "failed"), F.col("event_time"))).alias("ended_at"),
        F.max((st == "success").cast("int")).alias("_ok"),
        F.max((st == "failed").cast("int")).alias("_failed"),
        F.max_by(F.when(st == "success", F.col("rows_read")),
                 F.when(st == "success", F.col("event_time"))).alias("rows_read"),
        F.max_by(F.when(st == "success", F.col("rows_valid")),
                 F.when(st == "success", F.col("event_time"))).alias("rows_valid"),
        F.max_by(F.when(st == "success", F.col("rows_rejected")),
                 F.when(st == "success", F.col("event_time"))).alias("rows_rejected"),
    )
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return out.select(
        "run_id", "source_name", "pipeline_name", "started_at", "ended_at",
        duration.cast("double").alias("duration_seconds"),
        F.when(F.col("_ok") == 1, "success").when(F.col("_failed") == 1, "failed")
        .otherwise("unfinished").alias("final_status"),
        "rows_read", "rows_valid", "rows_rejected")


def failed_runs(audit: DataFrame) -> DataFrame:
    """Failed runs, their last error, and when their source next succeeded.

    The next success is searched within the failure's day, then in the
    nearest later day with a success, so no task holds a source's whole
    history.
    """
    events = audit.distinct()
    st = _status()
    failed = (events.where(st == "failed").groupBy("run_id")
              .agg(F.max("source_name").alias("source_name"),
                   F.max("pipeline_name").alias("pipeline_name"),
                   F.max("event_time").alias("failed_at"),
                   F.max_by("error_message", "event_time").alias("error_message")))
    success = events.where(st == "success").select("source_name", "event_time")
    marks = failed.withColumn("event_time", F.col("failed_at"))
    nxt = next_event_after(marks, success, ["source_name"], "event_time", F.to_date,
                           "next_success_at", "run_id")
    return nxt.select("run_id", "source_name", "pipeline_name", "failed_at", "error_message",
                      "next_success_at")
