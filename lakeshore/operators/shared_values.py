"""Group members that are linked through values they share.

Two members are linked when they have a value in common, and groups are what chains of
links hold together.  A value shared by very many members is one node with many edges,
never a set of pairs.

Each round every label moves to the least label that it shares a value with.  Those
moves are followed to their end by doubling, so a long chain costs a logarithmic number
of joins, and each round at least halves the labels that still have a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize


def group_by_shared_values(edges: DataFrame, member: str, value: str) -> DataFrame:
    """Map each ``member`` of ``edges`` to its ``group``, the least member of it.  NULL
    members are ignored; a NULL value links nothing."""
    edges = materialize(edges.where(F.col(member).isNotNull()).select(
        F.col(member).alias("label"), F.col(value).alias("value")).distinct(), "links")
    groups = edges.select(F.col("label").alias(member), F.col("label").alias("group")).distinct()
    edges = edges.where("value is not null")
    while True:
        least = edges.groupBy("value").agg(F.min("label").alias("least"))
        moves = materialize(edges.join(least, "value").groupBy("label")
                            .agg(F.min("least").alias("to")).where("to < label"), "moves")
        if moves.isEmpty():
            return groups
        moves = followed(moves)
        edges = materialize(edges.join(moves, "label", "left").select(
            F.coalesce("to", "label").alias("label"), "value").distinct(), "links")
        groups = materialize(groups.join(moves.withColumnRenamed("label", "group"), "group", "left")
                             .select(member, F.coalesce("to", "group").alias("group")), "groups")


def followed(moves: DataFrame) -> DataFrame:
    """Moves (``label``, ``to``) that lead to a label which itself moves, led on to the
    last one.  They always lead to a lesser label, so there is one."""
    while True:
        on = moves.select(F.col("label").alias("to"), F.col("to").alias("on"))
        further = materialize(moves.join(on, "to", "left").select(
            "label", F.coalesce("on", "to").alias("to"), F.col("on").isNotNull().alias("moved")),
            "moves")
        moves = further.drop("moved")
        if further.where("moved").isEmpty():
            return moves
