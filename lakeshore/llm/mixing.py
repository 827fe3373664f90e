"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source has a target number of words.  The mix is made of blocks of equally
many words, and a block goes to the source with the highest quotient of target
and blocks already held, as seats go to parties.  That is done shard by shard:
large sources are spread over many shards and small ones stay whole, so no task
holds a whole source and no source is rounded away.

Within a shard, a source's documents lie end to end in a seeded order, and its
quota is a run of blocks from a seeded start.  Quotas beyond the source's size
repeat it.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.words import WORD
from lakeshore.session import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 100_000
SEED = 20_240


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
             weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Return one row per document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``taken``, the words that the mix
    takes from it, counted as often as they are repeated, and ``copies``, how
    often it takes the word in the middle.

    Sources take the weights in turn, in code point order with NULL last, and
    share as many words as there are in total.  No source gives more than
    MAX_REPEATS times its size; what it lacks goes to the others by weight.  A
    NULL text has no words.  Equal rows are separate documents.  Other columns
    are ignored, and a rerun takes the same words.
    """
    sizes = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
        .alias("size")), "sizes")
    sources = materialize(targets(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")), weights), "targets")
    shards = F.ceil(F.col("source_size") / SHARD_WORDS)
    house = F.greatest(F.ceil(F.col("total") / SHARD_WORDS), F.lit(1))
    placed = (sizes.join(sources.withColumnRenamed("source", "of"),
                         F.col("source").eqNullSafe(F.col("of")))
              .withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("shard", F.pmod(F.xxhash64("place") + F.pmod(
                  F.col("shuffled"), F.greatest(shards, F.lit(1))), house)))
    cells = quotas(placed.groupBy("place", "shard").agg(
        F.sum("size").alias("cell"),
        F.first(F.col("target") / F.greatest("source_size", F.lit(1))).alias("rate")))
    cell = Window.partitionBy("place", "shard")
    end = F.sum("size").over(cell.orderBy("shuffled", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0))
    words = F.least(F.col("quota") * BLOCK_WORDS, F.col("cell") * MAX_REPEATS)
    start = F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), F.greatest(
        F.ceil(F.col("cell") / BLOCK_WORDS), F.lit(1))) * BLOCK_WORDS

    def inside(first, last):
        return F.greatest(F.least("end", last) - F.greatest(F.col("end") - F.col("size"), first),
                          F.lit(0))

    middle = F.col("end") - F.ceil(F.col("size") / 2)
    held = ((middle >= F.col("start")) & (middle < F.col("stop"))) | (
        middle < F.col("stop") - F.col("cell"))
    return (placed.join(cells, ["place", "shard"])
            .withColumn("end", end)
            .withColumn("times", F.when(F.col("cell") > 0, F.floor(words / F.col("cell")))
                        .otherwise(0))
            .withColumn("start", start)
            .withColumn("stop", F.col("start") + words - F.col("times") * F.col("cell"))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("times") * F.col("size") + inside(F.col("start"), F.col("stop"))
                     + inside(F.lit(0), F.col("stop") - F.col("cell"))).alias("taken"),
                    F.when(F.col("size") > 0, F.col("times") + held.cast("int")).otherwise(0)
                    .alias("copies")))


def targets(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``place``, ``total`` and ``target`` to a table of one row per source.

    Sources are filled up in the order in which they reach their limit.  The
    words per weight left for those after them rise until the first source that
    stays below its limit, and fall from there on, so the highest value counts.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (sources
              .withColumn("place", F.row_number().over(
                  Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.get(F.array(*map(F.lit, weights)),
                                          (F.col("place") % len(weights)).cast("int")))
              .withColumn("limit", F.col("source_size") * MAX_REPEATS)
              .withColumn("total", F.sum("source_size").over(everything)))
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (ranked.withColumn("level", left / sharing)
            .select("source", "source_size", "place", "total", F.least(
                F.col("limit").cast("double"),
                F.col("weight") * F.max("level").over(everything)).alias("target")))


def quotas(cells: DataFrame) -> DataFrame:
    """Add ``quota`` to the cells (one source in one shard, with its words and
    its rate of use): whole blocks, by the highest quotients of the shard.

    All quotients above a bound that surely is too high win at once; only the
    next one or two of each source are then ranked for what remains.
    """
    shard = Window.partitionBy("shard")
    held = (cells.withColumn("share", F.col("cell") * F.col("rate") / BLOCK_WORDS)
            .withColumn("blocks", F.round(F.sum("share").over(shard)))
            .withColumn("exact", F.greatest(F.sum("share").over(shard), F.lit(1e-9)))
            .withColumn("half", F.count(F.lit(1)).over(shard) / 2)
            .withColumn("sure", F.greatest(F.floor(
                F.col("share") * (F.col("blocks") - F.col("half")) / F.col("exact") + 0.5),
                F.lit(0)))
            .withColumn("open", F.col("blocks") - F.sum("sure").over(shard)))
    most = F.floor(F.col("share") * (F.col("blocks") + F.col("half")) / F.col("exact") + 0.5) + 1
    ranked = (held.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.greatest(
        most, F.col("sure") + 1))))
        .withColumn("rank", F.row_number().over(shard.orderBy(
            (F.col("share") / (2 * F.col("seat") - 1)).desc(), "place", "seat"))))
    return ranked.groupBy("place", "shard").agg(
        F.first("cell").alias("cell"),
        (F.first("sure") + F.count_if(F.col("rank") <= F.col("open"))).alias("quota"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                  text: str = "text", **options) -> DataFrame:
    """The documents of the mix, with all their columns: each is repeated as
    often as the mix takes the word in its middle.  So documents of any length
    are taken at the rate of their source, also those longer than a quota.
    ``doc_id`` must name one text; a document without words is left out."""
    times = (plan_mix(docs, doc_id, source, text, **options)
             .groupBy("doc_id").agg(F.max("copies").cast("int").alias("times"))
             .where("times > 0"))
    # The documents travel as one column, so theirs may have any names.
    return (docs.select(F.struct("*").alias("document"), F.col(doc_id).alias("of"))
            .join(times, F.col("of").eqNullSafe(F.col("doc_id")))
            .select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*"))
