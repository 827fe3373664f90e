"""The load control history: which mark each source has reached.

The history is append-only.  A source's current mark is the
``last_watermark_value`` of its newest row (greatest ``updated_at``, ties by
greatest ``run_id``); the pipeline name plays no part in choosing it.  A NULL
or missing mark means 1900-01-01, so a first load takes everything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.incremental import DEFAULT_WATERMARK, keep_latest
from lakeshore.sources.store import (
    CONTROL_SCHEMA, flat_schema, from_micros, local_rows, new_run_id, utc_now)

CONTROL_ORDER = ("updated_at", "run_id")


def current_marks(control: DataFrame) -> DataFrame:
    """The newest control row of every source, with its columns unchanged."""
    cols = [f.name for f in CONTROL_SCHEMA.fields]
    return keep_latest(control.select(*cols), ["source_name"], order_by=CONTROL_ORDER)


def effective_marks(control: DataFrame, sources: list[str]) -> DataFrame:
    """``source_name, current_mark`` for each of ``sources``, defaulted to
    1900-01-01 when the source has no row or a NULL mark."""
    wanted = local_rows(control.sparkSession, [(s,) for s in sources],
                        flat_schema("source_name string"))
    marks = current_marks(control).select("source_name", "last_watermark_value")
    return (wanted.join(marks, "source_name", "left")
            .select("source_name",
                    F.coalesce("last_watermark_value",
                               F.lit(DEFAULT_WATERMARK).cast("timestamp")).alias("current_mark")))


def current_mark(control: DataFrame, source: str) -> dt.datetime:
    """The mark a load of ``source`` starts from, as a driver-side value (it
    becomes a literal filter that Parquet can push down)."""
    rows = (control.where(F.col("source_name") == source)
            .orderBy(F.col("updated_at").desc(), F.col("run_id").desc()).limit(1)
            .select(F.unix_micros("last_watermark_value")).collect())
    mark = from_micros(rows[0][0]) if rows else None
    return DEFAULT_WATERMARK if mark is None else mark


def next_control_rows(control: DataFrame, marks: Mapping[str, dt.datetime],
                      run_ids: Mapping[str, str] | None = None,
                      clock: dt.datetime | None = None) -> DataFrame:
    """New control rows, one per source in ``marks``, stamped later than
    every existing row so they become current."""
    latest = from_micros(control.agg(F.unix_micros(F.max("updated_at"))).collect()[0][0])
    now = clock or utc_now()
    if latest is not None:
        now = max(now, latest + dt.timedelta(milliseconds=1))
    run_ids = run_ids or {}
    rows = [(s, f"load_{s}_silver", m, run_ids.get(s) or new_run_id(), now)
            for s, m in marks.items()]
    return local_rows(control.sparkSession, rows, CONTROL_SCHEMA)
