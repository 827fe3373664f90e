"""Incremental-load operators: the stored-mark filter, latest version per key,
and the next mark.

The stored "watermark" of a load is a batch high-water mark on the landing
column ``ingestion_time``.  It is not Spark's streaming ``withWatermark``:
a row whose stamp is at or below the mark is never loaded by a strictly-newer
load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A missing or NULL stored mark means "load everything after this instant".
DEFAULT_WATERMARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

LANDING_ORDER = ("ingestion_time", "ingest_seq")
#: Helper column of a load; feeds do not use names of this form.
VERSIONS = "_load_versions"


def mark_literal(mark: dt.datetime | None) -> Column:
    """A typed timestamp literal for ``mark`` (the default when None), so the
    comparison is pushed down to the Parquet scan as a plain filter."""
    mark = DEFAULT_WATERMARK if mark is None else mark
    if mark.tzinfo is None:
        mark = mark.replace(tzinfo=dt.timezone.utc)
    return F.lit(mark).cast("timestamp")


def since_watermark(df: DataFrame, mark: dt.datetime | None, on: str = "ingestion_time") -> DataFrame:
    """Rows strictly newer than ``mark``; rows equal to it or NULL are left out.
    No upper bound."""
    return df.where(F.col(on) > mark_literal(mark))


def up_to_watermark(df: DataFrame, mark: dt.datetime | None, on: str = "ingestion_time") -> DataFrame:
    """Rows at or before ``mark``: what earlier loads have already seen."""
    return df.where(F.col(on) <= mark_literal(mark))


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = LANDING_ORDER,
    keep_null_keys: bool = False,
    count_versions: bool = False,
) -> DataFrame:
    """The newest row per key: greatest ``order_by``, ties broken by the other
    columns, so the choice never depends on row order.

    Implemented as a grouped ``max_by`` ordered by the ordering columns.  The rows that it
    keeps leave out the keys, which the groups have already.
    Unlike a window, the aggregation combines map-side, so a key holding a
    large share of the rows is reduced inside every map task before the
    shuffle, and no task ever has to sort one key's whole history.

    Rows with a NULL key part are dropped, or with ``keep_null_keys`` kept as
    often as they occur.  With ``count_versions`` the column :data:`VERSIONS` tells
    how many input rows each output row stands for (1 for NULL-key rows).
    """
    keys = list(keys)
    cols = df.columns
    rest = [c for c in cols if c not in order_by]
    # Ties on ``order_by`` fall to a hash of the other columns: deterministic,
    # and much cheaper to compare than the whole row.
    ordering = F.struct(*[F.col(c) for c in order_by], F.xxhash64(*[F.col(c) for c in rest]))
    values = [F.col(c) for c in cols if c not in keys] or [F.lit(None)]
    latest = F.max_by(F.struct(*values), ordering).alias("_latest")
    newest = [F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in cols]
    n = F.count(F.lit(1)).alias("_n")
    if not keep_null_keys:
        out = (df.where(~any_null(keys))
               .groupBy(*keys).agg(latest, n)
               .select(*newest, F.col("_n").alias(VERSIONS)))
    else:
        # NULL-key rows are grouped by two hashes of their whole content
        # (96 bits), which merges only exact copies; the count then restores
        # every occurrence.  Rows with a key get NULL hashes and group by key.
        null_key = any_null(keys)
        # Hashes skip NULLs, so their positions are hashed too.
        every = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
        grouped = (df.groupBy(*[F.col(k) for k in keys],
                              F.when(null_key, F.xxhash64(*every)).alias("_h1"),
                              F.when(null_key, F.hash(*every)).alias("_h2"))
                   .agg(latest, n))
        is_null_group = F.col("_h1").isNotNull()
        out = (grouped
               .withColumn("_rep", F.explode(
                   F.when(is_null_group, F.sequence(F.lit(1), F.col("_n")))
                   .otherwise(F.array(F.lit(1)))))
               .select(*newest,
                       F.when(is_null_group, F.lit(1)).otherwise(F.col("_n"))
                       .cast("bigint").alias(VERSIONS)))
    return out if count_versions else out.drop(VERSIONS)


def next_watermark(df: DataFrame, previous: dt.datetime | None, on: str = "ingestion_time") -> Column:
    """Aggregate expression for the new mark: the greatest stamp in the
    increment, never below the previous mark (which it keeps when the
    increment is empty)."""
    return F.greatest(F.max(on), mark_literal(previous)).alias("new_mark")
