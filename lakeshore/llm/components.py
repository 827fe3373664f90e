"""Connected components of a link table, in a logarithmic number of joins.

Every round each node moves to the smallest of itself and its neighbours, by a
hash order that changes with the round, and the links are rewritten between the
nodes moved to.  Neighbours stay neighbours or meet, so connectivity is kept,
and chains shrink by a constant factor whatever their numbering.  A node with
very many links is reduced map-side when its smallest neighbour is sought, and
most of those links become equal after one round and are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (bigint columns ``a`` and ``b``) to its
    component: ``node``, ``component``.  The component is named by one of its
    nodes, not necessarily the smallest.  Links with a NULL end and links of a
    node with itself count for nothing."""
    links = materialize(links.where("a <> b").distinct(), "links")
    labels, rounds = None, 0
    while rounds == 0 or not links.isEmpty():
        def order(node: Column, turn: int = rounds) -> Column:
            return F.xxhash64(F.lit(turn), node)

        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        nearest = both.groupBy("node").agg(F.min_by("other", order(F.col("other"))).alias("near"))
        moved = materialize(nearest.select("node", F.when(
            order(F.col("near")) < order(F.col("node")), F.col("near"))
            .otherwise(F.col("node")).alias("to")), "moves")
        labels = moved.withColumnRenamed("to", "component") if labels is None else (
            labels.join(moved.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")))
        links = materialize(
            links.join(moved.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(), "links")
        rounds += 1
    return labels
