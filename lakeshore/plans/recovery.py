"""Bring rows that landed behind the stored mark into silver.

A load takes rows newer than its mark, so a row that was stamped before the mark but
landed after the load is skipped for good.  Its file is not in the ledger, which is how
such rows are found.  They are merged by age: an order that has a newer version in
silver keeps it.  Doing it twice changes nothing, and the mark stays where it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.incremental import LANDING_ORDER, keep_latest, up_to_watermark
from lakeshore.plans.entities import EntitySpec
from lakeshore.plans.silver import (
    IS_VALID, batch_id_for, judge, rejected_rows, trim_keys, valid_rows)
from lakeshore.sources.store import Lakehouse, new_run_id


def split_by_ledger(bronze: DataFrame, ledger: DataFrame, source: str,
                    mark: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows at or before the mark: those of files in the ledger, and the late ones."""
    recorded = (ledger.where(F.col("source_name") == source)
                .select(F.col("file_path").alias("source_file")).distinct())
    seen = up_to_watermark(bronze, mark)
    return (seen.join(recorded, "source_file", "left_semi").select(bronze.columns),
            seen.join(recorded, "source_file", "left_anti").select(bronze.columns))


def recover_late_rows(lake: Lakehouse, spec: EntitySpec, bronze: DataFrame,
                      mark: dt.datetime) -> DataFrame:
    """Merge the late rows of a feed into its stored silver table; returns the keys it
    added or replaced, as they now stand, with ``action``.

    Every late row is judged on its own, and the newest valid one of a key counts.
    Rejected rows go to a quarantine batch of their own.  A file enters the ledger if
    none of its rows lies beyond the mark, where the next load will take it.
    """
    run_id, batch_id = new_run_id(), f"late-{batch_id_for(spec, mark)}"
    _, late = split_by_ledger(bronze, lake.ledger.read(), spec.source_name, mark)
    judged = lake.stage(spec.source_name, batch_id, run_id,
                        judge(trim_keys(late.dropDuplicates(), spec), spec))
    silver = lake.ensure_table(f"silver_{spec.source_name}", valid_rows(judged, spec))
    order = F.struct(*LANDING_ORDER)
    current = silver.select(*spec.keys, order.alias("_stored"))
    newest = keep_latest(valid_rows(judged.where(IS_VALID), spec), spec.keys)
    changed = lake.stage(spec.source_name, f"{batch_id}-changes", run_id, (
        newest.join(current, list(spec.keys), "left")
        .where(F.col("_stored").isNull() | (order > F.col("_stored")))
        .withColumn("action", F.when(F.col("_stored").isNull(), "added").otherwise("replaced"))
        .drop("_stored")))
    lake.merge_table(f"silver_{spec.source_name}", changed.drop("action"), spec.keys, run_id)
    lake.write_quarantine(spec.source_name, rejected_rows(judged, spec), batch_id)
    files = late.select("source_file").distinct()
    whole = (bronze.join(files, "source_file", "left_semi")
             .groupBy(F.col("source_file").alias("file_path"))
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.max("ingestion_time").alias("last_ingestion_time")))
    lake.record_files(spec.source_name, up_to_watermark(whole, mark, "last_ingestion_time"),
                      run_id, f"{batch_id}-{run_id}")
    return changed.select(*spec.keys, "action",
                          *[c for c in changed.columns if c not in (*spec.keys, "action")])
