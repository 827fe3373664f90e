"""Looking rows up by a key that very many of them may share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has more than this part of all counted rows, so there are fewer
#: hot keys than this.
HOT_PART = 10_000


def look_up(rows: DataFrame, counted: DataFrame, key: str, spread: Column) -> DataFrame:
    """``rows`` with the struct ``found`` of what ``counted`` says about their ``key``, a
    bigint; NULL where it says nothing.  ``counted`` is a stored table of one row per key,
    with ``n``, how many rows have it.

    The few hot keys are sent to every task.  Their rows then need no partner and are dealt
    out by ``spread``, a bigint that differs between them, so no task gets a whole key."""
    total = counted.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * HOT_PART > total
    said = F.struct(*[c for c in counted.columns if c not in (key, "n")])
    known = counted.where(hot).select(F.col(key).alias("_hot_key"), said.alias("_hot"))
    others = counted.where(~hot).select(F.col(key).alias("_other_key"), said.alias("_other"))
    dealt = (rows.join(F.broadcast(known), F.col(key) == F.col("_hot_key"), "left")
             .withColumn("_dealt_by", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(spread)))
    return (dealt.join(others, F.col("_dealt_by") == F.col("_other_key"), "left")
            .select(*rows.columns, F.coalesce("_hot", "_other").alias("found")))
