"""Catching silver up one landing day at a time, in one pass.

Loading day by day, each day deduplicated and judged on its own and upserted
into the previous result, is what a scheduler catching up after an outage
would do.  Its outcome can be computed without running the days one after
another: every day batch picks the newest version of each key and judges
it; a valid winner replaces whatever earlier days left, and nothing is ever
deleted.  So a key ends with the valid day-winner of its latest day that had
one.  The whole catch-up is two grouped aggregations over the increment,
whatever the number of days, and it gives exactly the sequential result
(which can differ from one large load: a valid version survives when its
invalid successor lands on a later day).

Batch k holds the increment rows after the previous UTC midnight (the mark
for the first batch) and at or before the end of day k; days without rows
are skipped.  Each batch keeps its own quarantine partition and control row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.incremental import keep_latest, mark_literal
from lakeshore.plans.entities import EntitySpec
from lakeshore.plans.silver import (
    IS_VALID, LoadCounts, SilverLoad, batch_id_for, judge, rejected_rows, trim_keys, valid_rows)
from lakeshore.sources.store import (
    CONTROL_SCHEMA, Lakehouse, from_micros, local_rows, new_run_id, utc_now)

BATCH = "_batch_end"


def batch_end(ts: str = "ingestion_time") -> Column:
    """The UTC midnight that closes a row's day batch (a row exactly at
    midnight belongs to the day that ends there)."""
    day_start = F.date_trunc("day", F.col(ts))
    return F.when(day_start == F.col(ts), day_start).otherwise(
        day_start + F.expr("INTERVAL 1 DAY"))


def judged_by_day(increment: DataFrame, spec: EntitySpec) -> DataFrame:
    """The judged winners of every day batch, with ``_batch_end``."""
    keyed = trim_keys(increment, spec).withColumn(BATCH, batch_end())
    winners = keep_latest(keyed, [*spec.keys, BATCH], keep_null_keys=True)
    return judge(winners, spec)


def catch_up_silver(judged: DataFrame, spec: EntitySpec) -> DataFrame:
    """Silver after upserting every day batch in turn into an empty target."""
    return keep_latest(valid_rows(judged.drop(BATCH), spec), spec.keys)


def batch_ids(spec: EntitySpec, mark: dt.datetime) -> Column:
    """Per-batch identity: the source and the batch's starting boundary."""
    start = F.greatest(F.col(BATCH) - F.expr("INTERVAL 1 DAY"), mark_literal(mark))
    return F.concat(F.lit(f"{spec.source_name}-"), F.date_format(start, "yyyyMMddHHmmssSSSSSS"))


def run_catch_up(lake: Lakehouse, spec: EntitySpec, bronze: DataFrame,
                 mark: dt.datetime) -> DataFrame:
    """Catch ``spec``'s silver table up from ``mark``; returns the silver
    table.  Writes silver, every batch's quarantine partition, the files in the
    ledger, then one control row per batch; a rerun replaces all of it."""
    load = SilverLoad(lake, spec, bronze, mark=mark, batch_id=f"catch-up-{mark:%Y%m%d%H%M%S%f}")
    load.start()
    try:
        _catch_up(load)
    except Exception as exc:
        load.fail(f"{type(exc).__name__}: {exc}")
        raise
    load.audit("Success", with_counts=True)
    return load.silver()


def _catch_up(load: SilverLoad) -> None:
    lake, spec, mark = load.lake, load.spec, load.mark
    judged = lake.stage(spec.source_name, load.batch_id, load.run_id,
                        judged_by_day(load.increment(), spec))
    lake.merge_table(load.table_name, catch_up_silver(judged, spec), spec.keys)
    rejected = rejected_rows(
        judged.withColumn("batch_id", batch_ids(spec, mark)).drop(BATCH), spec)
    lake.write_quarantine_batches(spec.source_name, rejected, spec.keys,
                                  since=batch_id_for(spec, mark))
    load.record_files()
    ends = (judged.groupBy(BATCH).agg(F.unix_micros(F.max("ingestion_time")).alias("m"),
                                      F.count(F.lit(1)).alias("n"), F.count_if(IS_VALID).alias("v"))
            .orderBy(BATCH).collect())
    load.counts = LoadCounts(load.increment().count(), sum(r.n for r in ends),
                             sum(r.v for r in ends), sum(r.n - r.v for r in ends))
    # One control row per day batch (as many as there are days), stamped in
    # batch order so the last batch's row is current; appended in one write.
    latest = from_micros(lake.control.read().agg(F.unix_micros(F.max("updated_at")))
                         .collect()[0][0])
    base = max(utc_now(), latest + dt.timedelta(milliseconds=1)) if latest else utc_now()
    rows = [(spec.source_name, spec.pipeline_name, from_micros(r.m), new_run_id(),
             base + dt.timedelta(milliseconds=i)) for i, r in enumerate(ends)]
    if rows:
        lake.control.append(local_rows(lake.spark, rows, CONTROL_SCHEMA))
