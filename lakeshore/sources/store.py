"""The lakehouse folder that loads write to.

Plain Parquet has no transactions and no ``MERGE``, and overwriting a path
from a DataFrame that reads that same path destroys it.  So every table
write goes to a fresh snapshot folder, and a small append-only pointer log
(``_catalog``) names the current snapshot of each table.  A merge writes only
its own rows, as an increment to the snapshot; readers see them in place of older
rows with their keys, and every COMPACT_AFTER increments the table is written anew.
Versions added with :meth:`Lakehouse.add_versions` are an increment too, of which
readers see the newest per key, so adding them reads nothing of the table.
A job that dies before appending its pointer leaves the table as it was.  This
assumes one writer per table; a deployment with a table format would use its
``MERGE INTO`` instead.

Layout under ``root``::

    _catalog/                       pointer log: table_name, snapshot_path, ...
    tables/<name>/<snapshot>/       silver and gold snapshots, and increments to them
    staging/<source>/<batch>/<run>/ judged increments, read by every later step
    quarantine/<source>/batch_id=*/ rejected rows, one partition per batch
    control/ audit/ ledger/         rows appended to the given histories
    exports/<name>/                 reporting extracts, replaced on each run
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType)

from lakeshore.operators.incremental import LANDING_ORDER, keep_latest
from lakeshore.operators.merge import upsert

_TYPES: dict[str, DataType] = {
    "string": StringType(), "timestamp": TimestampType(), "bigint": LongType(),
    "int": IntegerType(), "double": DoubleType(), "boolean": BooleanType(), "date": DateType()}


def flat_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."`` without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


CONTROL_SCHEMA = flat_schema(
    "source_name string, pipeline_name string, last_watermark_value timestamp, "
    "run_id string, updated_at timestamp")
AUDIT_SCHEMA = flat_schema(
    "run_id string, pipeline_name string, source_name string, activity_name string, "
    "status string, error_message string, event_time timestamp, rows_read bigint, "
    "rows_valid bigint, rows_rejected bigint")
LEDGER_SCHEMA = flat_schema(
    "source_name string, file_path string, file_size bigint, modified_at timestamp, "
    "row_count bigint, run_id string, loaded_at timestamp, last_ingestion_time timestamp")
CATALOG_SCHEMA = flat_schema(
    "table_name string, snapshot_path string, run_id string, committed_at timestamp, "
    "merge_keys string, version_order string")
#: Increments a table gathers before a merge writes it whole again.
COMPACT_AFTER = 16


def new_run_id() -> str:
    """32 lower-case hex digits."""
    return uuid.uuid4().hex


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def from_micros(micros: int | None) -> dt.datetime | None:
    """A timestamp collected as epoch microseconds (``unix_micros``), as an
    aware UTC datetime.  Collecting the timestamp itself would give a naive
    value in the Python process's local zone."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def local_rows(spark: SparkSession, rows: Sequence[Sequence], schema: StructType) -> DataFrame:
    """A DataFrame of a few driver-side records (audit events, control rows),
    built from literals inside the JVM, so no Python worker is involved."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def read_optional(spark: SparkSession, path: str, schema: StructType,
                  recursive: bool = False) -> DataFrame:
    """The Parquet data at ``path`` with ``schema``, or no rows if nothing has
    been written there yet.  ``recursive`` also reads nested folders."""
    try:
        reader = spark.read.schema(schema)
        if recursive:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return local_rows(spark, [], schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the columns and types of ``schema`` (missing
    columns NULL)."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


@dataclass
class AppendLog:
    """An append-only table: the rows of the given history files plus
    everything this lakehouse appended.  The history files are never
    rewritten."""

    spark: SparkSession
    path: str
    schema: StructType
    seeds: Sequence[str] = field(default_factory=tuple)

    def read(self) -> DataFrame:
        parts = [conform(self.spark.read.parquet(p), self.schema) for p in self.seeds]
        parts.append(self.appended())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def appended(self) -> DataFrame:
        """The rows this lakehouse added, without the given history."""
        return conform(read_optional(self.spark, self.path, self.schema, recursive=True),
                       self.schema)

    def append(self, df: DataFrame) -> None:
        """Add rows in a folder of their own, so appends from concurrent jobs
        never share a commit directory."""
        folder = f"{self.path}/{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        conform(df, self.schema).write.parquet(folder)

    def put(self, df: DataFrame, batch: str) -> None:
        """Write the rows of one named batch, replacing an earlier write of
        the same batch, so a replayed batch is recorded once."""
        conform(df, self.schema).write.mode("overwrite").parquet(f"{self.path}/{batch}")

    def append_rows(self, rows: Sequence[dict]) -> None:
        """Append a few driver-side records (one per run), such as audit
        events."""
        self.append(local_rows(self.spark, [tuple(r.get(f.name) for f in self.schema.fields)
                                            for r in rows], self.schema))


class Lakehouse:
    """Tables, quarantine and histories under one root folder.

    ``control_seed``, ``audit_seed`` and ``ledger_seed`` are existing history
    tables (for instance those an earlier system kept); they are read as the
    start of each history and never modified.
    """

    def __init__(self, spark: SparkSession, root: str, control_seed: str | None = None,
                 audit_seed: str | None = None, ledger_seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.control = AppendLog(spark, f"{self.root}/control", CONTROL_SCHEMA,
                                 [control_seed] if control_seed else [])
        self.audit = AppendLog(spark, f"{self.root}/audit", AUDIT_SCHEMA,
                               [audit_seed] if audit_seed else [])
        self.ledger = AppendLog(spark, f"{self.root}/ledger", LEDGER_SCHEMA,
                                [ledger_seed] if ledger_seed else [])
        self.catalog = AppendLog(spark, f"{self.root}/_catalog", CATALOG_SCHEMA)
        # What this object committed or looked up: the snapshot of each table, then
        # its increments with their keys.  It is the tables' only writer, so the
        # pointer log need not be read again.
        self._parts: dict[str, list[tuple[str, str | None]]] = {}
        # Of tables of versions, the columns that order them.
        self._orders: dict[str, str] = {}

    # -- tables ------------------------------------------------------------
    def table_parts(self, name: str) -> list[tuple[str, str | None]]:
        """The folders that hold ``name``, oldest first: a snapshot, and each increment
        with its comma-separated keys.  Empty if there is no such table."""
        if name not in self._parts:
            log = self.catalog.read().where(F.col("table_name") == name).select(
                F.struct("committed_at", "snapshot_path").alias("at"), "merge_keys", "version_order")
            base = log.where("merge_keys IS NULL").agg(F.max("at").alias("base"))
            # At most COMPACT_AFTER rows, or for versions about half of all that were added.
            found = log.join(F.broadcast(base), F.col("at") >= F.col("base")).orderBy("at").select(
                "at.snapshot_path", "merge_keys", "version_order").collect()
            if not found:
                return []
            self._parts[name] = [(r.snapshot_path, r.merge_keys) for r in found]
            if found[-1].version_order:
                self._orders[name] = found[-1].version_order
        return self._parts[name]

    def read_table(self, name: str) -> DataFrame | None:
        """The table as it stands, or None.  Increments are reduced to the newest row per
        key first, and the snapshot gives up the rows that they replace."""
        parts = self.table_parts(name)
        if not parts:
            return None
        if len(parts) == 1:
            return self.spark.read.parquet(parts[0][0])
        keys = parts[1][1].split(",")
        if name in self._orders:
            versions = self.spark.read.option("mergeSchema", "true").parquet(*[p for p, _ in parts])
            return keep_latest(versions, keys, self._orders[name].split(","))
        base = self.spark.read.parquet(parts[0][0])
        added = [self.spark.read.parquet(path) for path, _ in parts[1:]]
        if len(added) == 1:
            return upsert(base, added[0], keys)
        numbered = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(added)])
        return upsert(base, keep_latest(numbered, keys, ["_part"]).drop("_part"), keys)

    def commit_table(self, name: str, df: DataFrame, run_id: str | None = None) -> None:
        """Write ``df`` as a new snapshot of ``name`` and make it current."""
        self.commit({name: df}, run_id)

    def merge_table(self, name: str, df: DataFrame, keys: Sequence[str],
                    run_id: str | None = None, together: Mapping[str, DataFrame] | None = None) -> None:
        """Merge ``df``, which has at most one row per key, into ``name``: its rows replace
        those with equal keys and are added otherwise.  Only they are written.  Tables in
        ``together`` get new snapshots, current at the same moment."""
        self.merge_tables({name: (df, keys)}, run_id, together)

    def merge_tables(self, merges: Mapping[str, tuple[DataFrame, Sequence[str]]],
                     run_id: str | None = None, together: Mapping[str, DataFrame] | None = None) -> None:
        """Merge rows into several tables, each given with its keys; all merges become
        current at the same moment."""
        tables, increments = dict(together or {}), {}
        for name, (df, keys) in merges.items():
            parts = self.table_parts(name)
            if 0 < len(parts) <= COMPACT_AFTER and name not in self._orders:
                tables[name], increments[name] = df, ",".join(keys)
            else:
                tables[name] = upsert(self.read_table(name), df, keys) if parts else df
                self._orders.pop(name, None)
        self.commit(tables, run_id, increments)

    def add_versions(self, name: str, df: DataFrame, keys: Sequence[str],
                     order_by: Sequence[str] = LANDING_ORDER) -> None:
        """Merge ``df``, which has at most one row per key, into ``name``, where the newest
        row of a key by ``order_by`` counts, whenever it was added.  The table is written
        anew once it has as many increments as were merged before, and COMPACT_AFTER at
        least: each row is then rewritten a few times at most, however many batches come."""
        parts = self.table_parts(name)
        if len(parts) > 1 and name not in self._orders:  # increments in the order they came
            self.commit({name: self.read_table(name)})
            parts = self.table_parts(name)
        self._orders[name] = ",".join(order_by)
        self.commit({name: df}, increments={name: ",".join(keys)} if parts else None)
        added = len(parts)
        if added and added % COMPACT_AFTER == 0 and 2 * added >= self.catalog.appended().where(
                F.col("table_name") == name).count():
            self.commit({name: self.read_table(name)})

    def commit(self, tables: Mapping[str, DataFrame], run_id: str | None = None,
               increments: Mapping[str, str] | None = None) -> None:
        """Write every table, then make all of them current with one append.  Tables named
        in ``increments``, with their keys, add to what they have."""
        now, rows = utc_now(), []
        for name, df in tables.items():
            path = f"{self.root}/tables/{name}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
            df.write.parquet(path)
            rows.append({"table_name": name, "snapshot_path": path, "run_id": run_id,
                         "committed_at": now, "merge_keys": (increments or {}).get(name),
                         "version_order": self._orders.get(name)})
        before = {r["table_name"]: self.table_parts(r["table_name"]) for r in rows if r["merge_keys"]}
        self.catalog.append_rows(rows)
        for r in rows:
            self._parts[r["table_name"]] = [*before.get(r["table_name"], []),
                                            (r["snapshot_path"], r["merge_keys"])]

    def ensure_table(self, name: str, like: DataFrame) -> DataFrame:
        """The current snapshot of ``name``; if there is none, create it empty
        with the schema of ``like``.  An existing table is left alone."""
        current = self.read_table(name)
        if current is not None:
            return current
        self.commit_table(name, like.limit(0))
        return self.read_table(name)

    # -- staging ---------------------------------------------------------
    def stage(self, source: str, batch_id: str, run_id: str, df: DataFrame) -> DataFrame:
        """Materialise ``df`` once so every later step of a run reads the same
        rows; it also cuts the lineage back to bronze."""
        path = f"{self.root}/staging/{source}/{batch_id}/{run_id}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # -- ledger ----------------------------------------------------------
    def record_files(self, source: str, files: DataFrame, run_id: str, batch: str) -> None:
        """Add ``files`` (``file_path``, ``row_count``, ``last_ingestion_time``) to the
        ledger, replacing what an earlier attempt at the same batch recorded."""
        self.ledger.put(files.withColumns({
            "source_name": F.lit(source), "run_id": F.lit(run_id),
            "loaded_at": F.lit(utc_now()).cast("timestamp")}), batch)

    # -- quarantine ------------------------------------------------------
    def quarantine_path(self, source: str) -> str:
        return f"{self.root}/quarantine/{source}"

    def write_quarantine(self, source: str, rejected: DataFrame, batch_id: str) -> None:
        """Replace the quarantine partition of ``batch_id``; other batches stay.
        A retry of the same batch therefore replaces its own rejects, and one
        that rejects nothing leaves none."""
        rejected.drop("batch_id").write.mode("overwrite").parquet(
            f"{self.quarantine_path(source)}/batch_id={batch_id}")

    def write_quarantine_batches(self, source: str, rejected: DataFrame,
                                 keys: Sequence[str], since: str) -> None:
        """Replace the quarantine partitions of every batch of one run: those present
        in ``rejected``, and earlier ones from ``since`` on (ids of a source sort by
        time), which are emptied.  Rows are range-partitioned by batch and key first, so
        each task writes a run of whole small batches (few files) while a
        very large batch is split across several tasks."""
        (rejected.repartitionByRange("batch_id", *keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.quarantine_path(source)))
        stale = self.read_quarantine(source, rejected.schema).where(
            F.col("batch_id") >= since).select("batch_id").distinct().join(
            rejected.select("batch_id").distinct(), "batch_id", "left_anti")
        for row in stale.collect():  # one per day at most
            self.write_quarantine(source, rejected.limit(0), row.batch_id)

    def read_quarantine(self, source: str, schema: StructType | None = None) -> DataFrame:
        """All batches of a source's quarantine.  With ``schema`` (which must
        include ``batch_id``), a quarantine never written to reads as empty."""
        path = self.quarantine_path(source)
        if schema is None:
            return self.spark.read.parquet(path)
        return read_optional(self.spark, path, schema)

    # -- exports -----------------------------------------------------------
    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the Parquet extract ``name`` and return it as read back."""
        path = self.export_path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
