"""Recording newly landed bronze files in the file ledger, as a stream.

The file stream's checkpoint makes each landed file part of exactly one
committed micro-batch.  Each batch records its files with their row counts
under a batch name derived from the feed and the batch number, replacing an
earlier attempt of the same batch, so a restart never records a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeshore.sources.store import Lakehouse, new_run_id, utc_now
from lakeshore.streaming.silver_stream import DEFAULT_FILES_PER_TRIGGER, landed_files


def ledger_rows(batch: DataFrame, source_name: str, run_id: str) -> DataFrame:
    return (batch.groupBy(F.col("source_file").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.max("ingestion_time").alias("last_ingestion_time"),
                 F.max("_file_size").alias("file_size"),
                 F.max("_file_modified").alias("modified_at"))
            .select(F.lit(source_name).alias("source_name"), "file_path", "file_size",
                    "modified_at", "row_count", F.lit(run_id).alias("run_id"),
                    F.lit(utc_now()).cast("timestamp").alias("loaded_at"),
                    "last_ingestion_time"))


def start_file_ingest(lake: Lakehouse, source_name: str, landing_dir: str, schema: StructType,
                      checkpoint: str | None = None,
                      files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> StreamingQuery:
    checkpoint = checkpoint or f"{lake.root}/_streams/ledger_{source_name}"
    stream = landed_files(lake.spark, landing_dir, schema, files_per_trigger).select(
        "source_file", "ingestion_time",
        F.col("_metadata.file_size").alias("_file_size"),
        F.col("_metadata.file_modification_time").alias("_file_modified"))

    def record(batch: DataFrame, epoch: int) -> None:
        lake.ledger.put(ledger_rows(batch, source_name, new_run_id()),
                        f"stream-{source_name}-{epoch:012d}")

    return (stream.writeStream.foreachBatch(record)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_file_ingest(lake: Lakehouse, landing: dict[str, tuple[str, StructType]],
                    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Ingest every feed in ``landing`` (source name to landing folder and
    schema) and return the ledger rows written by these streams: one per
    (source_name, file_path) with its row count and newest stamp."""
    queries = [start_file_ingest(lake, name, folder, schema, files_per_trigger=files_per_trigger)
               for name, (folder, schema) in landing.items()]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return lake.ledger.read()
