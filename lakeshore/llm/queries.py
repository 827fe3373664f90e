"""Ready-made jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (exact_copies, line_chunks, mixing, passages, periodic_runs,
                           phrases, quality_model, quality_rules, secrets, simhash, vectors)
from lakeshore.llm.byte_bpe import ByteBpe
from lakeshore.session import prepare


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of
    the ids and of the decoded bytes, to compare tokenizer builds by."""
    return table(spark, tables_dir, "documents").select(
        "doc_id", ByteBpe(spark).round_trip(F.col("text")).alias("trip")).select("doc_id", "trip.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of each known shape."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"] != secrets.KINDS.index("random"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), digest(secrets.span_text(base)).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"), count("random").alias("n_random"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and which one to keep."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere."""
    return passages.remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that occurred before."""
    return line_chunks.remove_repeated_chunks(table(spark, tables_dir, "documents"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash differs in two bits or less."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, by its text and by where it comes from."""
    docs = table(spark, tables_dir, "documents")
    model = quality_model.train(docs, table(spark, tables_dir, "labels"))
    return quality_model.judge(docs, model).select(
        "doc_id", "quality_score",
        (F.col("quality_score") >= quality_model.MIN_QUALITY).alias("kept"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the training mix takes from each document."""
    return mixing.plan_mix(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they rest on."""
    return quality_rules.apply_rules(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_bad_lines")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text but for capitals, and which one stays."""
    return exact_copies.find_copies(table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """How periodic each document is: its number of runs, the one with most periods,
    and digests of all runs and of the text without them, to compare corpora by."""
    found = periodic_runs.find_runs(docs)

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when(best.isNull() | (more > 0), run).otherwise(best)

    best = F.reduce("runs", F.get("runs", F.lit(0)), stronger)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        digest(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
               ).alias("runs_sha256"),
        digest(F.col("kept")).alias("collapsed_sha256"), "n_words")
