"""From raw documents to token ids, in five stages that each keep their result.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame that is written
before the next one reads it.  All but the last return documents with the columns
of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import line_chunks, mixing, quality_model, simhash
from lakeshore.llm.byte_bpe import ByteBpe
from lakeshore.session import materialize, prepare


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = f"{max(docs.columns, key=len)}_score"  # longer than any name in use
    scored = quality_model.judge(docs, quality_model.train(docs, labels), out=score)
    return scored.where(F.col(score) >= quality_model.MIN_QUALITY).drop(score)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove runs of lines that an earlier document holds; documents stay,
    even those of which nothing is left."""
    return line_chunks.clean_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, once if its row repeats."""
    kept = materialize(simhash.near_duplicates(docs).where("doc_id <=> component_id")
                       .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")), "kept-documents")

    def rows(ids: DataFrame) -> DataFrame:
        first = ids.select(F.col("doc_id").alias("first"))
        return docs.join(first, docs.doc_id.eqNullSafe(first["first"]), "left_semi")

    # Only rows that repeat are shuffled with their texts.
    return rows(kept.where("n = 1")).unionByName(rows(kept.where("n > 1")).dropDuplicates(["doc_id"]))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``source``, ``n_tokens`` and ``ids``."""
    return (docs.select("doc_id", "source", ByteBpe(spark).encode(F.col("text")).alias("ids"))
            .select("doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
