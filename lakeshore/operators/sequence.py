"""Previous value per key in time order, without one task per key.

A window partitioned by key puts a key's whole history in one task.  Here a
key's history is cut into buckets (for instance landing days): the previous
value is looked up inside the row's bucket, and for a bucket's first row it
is the last value of the key's nearest earlier bucket, taken from a table
with one row per (key, bucket) built by an aggregation that combines
map-side.  Only that small table needs a per-key window, and its size is
bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                   bucket: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in
    ``order_by`` order (NULL for the first).  ``bucket`` must be a column that
    never decreases along ``order_by`` within a key."""
    keys, order_by = list(keys), list(order_by)
    ordering = F.struct(*[F.col(c) for c in order_by])
    within = Window.partitionBy(*keys, bucket).orderBy(*order_by)
    rows = df.withColumn("_prev_in_bucket", F.lag(value).over(within))
    last = (df.groupBy(*keys, bucket)
            .agg(F.max_by(F.col(value), ordering).alias("_last")))
    earlier = Window.partitionBy(*keys).orderBy(bucket)
    carried = (last.withColumn("_prev_bucket_last", F.lag("_last").over(earlier))
               .select(*keys, bucket, "_prev_bucket_last"))
    first_in_bucket = F.row_number().over(within) == 1
    return (rows.withColumn("_first", first_in_bucket)
            .join(carried, [*keys, bucket], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_prev_bucket_last"))
                        .otherwise(F.col("_prev_in_bucket")))
            .drop("_prev_in_bucket", "_prev_bucket_last", "_first"))


def next_event_after(marks: DataFrame, events: DataFrame, keys: Sequence[str], time: str,
                     bucket, out: str, mark_id: str) -> DataFrame:
    """Add ``out`` to ``marks``: the earliest ``time`` among ``events`` of the
    same key strictly after the mark's own ``time`` (NULL if none).
    ``mark_id`` must identify each mark row.

    ``bucket`` maps a time column to a coarser, order-preserving bucket (for
    instance its day).  The search looks inside the mark's bucket first, then
    takes the first event of the nearest later bucket holding one, from a
    table with one row per (key, bucket)."""
    keys = list(keys)
    m = marks.withColumn("_b", bucket(F.col(time)))
    e = events.select(*keys, time).withColumn("_b", bucket(F.col(time)))
    id_type = dict(marks.dtypes)[mark_id]
    probe = (m.select(*keys, "_b", time, F.lit(False).alias("_event"),
                      F.col(mark_id).alias("_mark"))
             .unionByName(e.select(*keys, "_b", time, F.lit(True).alias("_event"),
                                   F.lit(None).cast(id_type).alias("_mark"))))
    after = (Window.partitionBy(*keys, "_b").orderBy(F.unix_micros(time))
             .rangeBetween(1, Window.unboundedFollowing))
    same = (probe.withColumn("_same", F.min(F.when(F.col("_event"), F.col(time))).over(after))
            .where(~F.col("_event")).select("_mark", "_same"))
    per_bucket = (e.select(*keys, "_b", F.col(time).alias("_first"))
                  .unionByName(m.select(*keys, "_b", F.lit(None).cast("timestamp").alias("_first")))
                  .groupBy(*keys, "_b").agg(F.min("_first").alias("_first")))
    later = Window.partitionBy(*keys).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    carried = per_bucket.withColumn("_later", F.min("_first").over(later)).drop("_first")
    marked = m.withColumn("_mark", F.col(mark_id))
    return (marked.join(same, "_mark", "left").join(carried, [*keys, "_b"], "left")
            .withColumn(out, F.coalesce("_same", "_later"))
            .drop("_mark", "_same", "_later", "_b"))


def value_in_force(events: DataFrame, versions: DataFrame, keys: Sequence[str], time: str,
                   order_by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out`` to ``events``: the ``value`` of the newest version of the event's key
    stamped at or before its ``time``, or of the oldest one if all are later, or NULL
    without any.  ``order_by`` orders versions and starts with their stamp.

    Events meet versions by key and day: each (key, day) row holds that day's versions
    and the one in force when it began.  A key with a third of all events is thus spread
    over its days, and events and versions are never paired.  ``events`` keeps its rows,
    also those without a key or time."""
    keys, stamp = list(keys), order_by[0]
    version = F.struct(*order_by, F.col(value).alias("_value"))
    days = (versions.groupBy(*keys, F.to_date(stamp).alias("_day"))
            .agg(F.array_sort(F.collect_list(version)).alias("_today")))
    asked = events.select(*keys, F.to_date(time).alias("_day")).distinct().withColumn(
        "_today", F.lit(None).cast(days.schema["_today"].dataType))
    days = days.unionByName(asked).groupBy(*keys, "_day").agg(F.max("_today").alias("_today"))
    per_key = Window.partitionBy(*keys)
    so_far = per_key.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("_before", F.last(F.get("_today", F.size("_today") - 1), True).over(so_far))
            .withColumn("_oldest", F.min(F.get("_today", F.lit(0))).over(per_key)))
    passed = F.filter("_today", lambda v: v[stamp] <= F.col(time))
    found = F.coalesce(F.get(passed, F.size(passed) - 1), F.col("_before"), F.col("_oldest"))
    return (events.withColumn("_day", F.to_date(time)).join(days, [*keys, "_day"], "left")
            .withColumn(out, found["_value"]).drop("_day", "_today", "_before", "_oldest"))
