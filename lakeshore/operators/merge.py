"""Upserts expressed as joins, for tables without ``MERGE``.

Keys compare with ``=``, so a NULL key never matches anything, and nothing is
ever deleted.  The source must hold at most one row per key (the loads
guarantee it by keeping the latest version per key first).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.incremental import LANDING_ORDER, keep_latest


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows are replaced whole by their source row (NULLs
    included), unmatched source rows are inserted, other target rows stay.

    One anti join on the keys plus a union; running it twice with the same
    source gives the same rows.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Update and insert only ``columns`` (keys included).  A matched row takes
    the source value even when it is NULL; an unmatched target row keeps its
    values.  Presence is tested with a marker column, since ``coalesce`` would
    ignore an update to NULL.

    The result has exactly ``columns``.
    """
    keys = list(keys)
    values = [c for c in columns if c not in keys]
    s = source.select(*keys, *values).withColumn("_in_source", F.lit(True)).alias("s")
    t = target.select(*keys, *values).alias("t")
    cond = reduce(lambda a, b: a & b, [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys])
    joined = t.join(s, cond, "full_outer")
    present = F.col("s._in_source").isNotNull()
    return joined.select(*[
        F.when(present, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        for c in columns])


def only_newer(source: DataFrame, target: DataFrame, keys: Sequence[str],
               order_by: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """The source rows that ``target`` lacks or has an older row for, by ``order_by``.
    Merging only these makes the result independent of the order in which batches
    arrive, and applying a batch twice changes nothing.  Of the target, only the keys and
    ``order_by`` are read."""
    order = F.struct(*order_by)
    stored = target.select(*keys, order.alias("_stored"))
    return (source.join(stored, list(keys), "left")
            .where(F.col("_stored").isNull() | (order > F.col("_stored")))
            .select(*source.columns))


def upsert_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str],
                    order_by: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Like :func:`upsert`, but only :func:`only_newer` rows replace or add."""
    return upsert(target, only_newer(keep_latest(source, keys, order_by), target, keys, order_by), keys)
