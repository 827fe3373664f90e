"""Global ranks without a global window.

``Window.orderBy(...)`` with no partition moves every row into one task.  To
rank all customers by a measure, :func:`count_below` instead

1. collapses rows to one per distinct value with its count (a value shared by
   a third of all rows becomes one row);
2. cuts the distinct values into ranges at approximate quantiles, so each
   range holds about the same number of distinct values;
3. ranks within each range (one task per range) and adds the count of all
   earlier ranges, taken from a table with one row per range.

The result is exact; only the range boundaries are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 256


def count_below(df: DataFrame, value: str, out: str, descending: bool = False,
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly smaller ``value``
    (strictly greater with ``descending``).  NULL values get NULL."""
    sign = -1 if descending else 1
    key = (F.col(value) * F.lit(sign)).alias("_v")
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(hist.select(F.col("_v").cast("double").alias("_v"))
                      .approxQuantile("_v", probs, 0.001)))
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucketed = hist.withColumn(
        "_b", F.size(F.filter(cut_array, lambda c: c < F.col("_v").cast("double"))))
    within = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_in", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    # One row per range: bounded by ``ranges``, so the running total over all
    # of them is a tiny single-task window and the join back is a broadcast.
    totals = bucketed.groupBy("_b").agg(F.sum("_n").alias("_t"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    lower = (ranked.join(F.broadcast(offsets.select("_b", "_off")), "_b")
             .select("_v", (F.col("_off") + F.col("_in")).cast("bigint").alias(out)))
    return (df.withColumn("_v", F.col(value) * F.lit(sign))
            .join(lower, "_v", "left").drop("_v"))
