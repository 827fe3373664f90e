"""Bronze to silver: one generic load for every feed.

The shape of every load is

    read stored mark -> keep newer rows -> latest version per key ->
    cleanse -> judge -> upsert valid rows -> quarantine rejects ->
    append the new mark -> audit the run

Keys are trimmed before dedup, so ``"7"`` and ``" 7"`` are one key.  Only the
newest version of a key is cleansed and judged: an invalid newest version
hides an older valid one (results depend on batch boundaries).  Rows with a
NULL key part skip dedup and are all rejected.

The plan functions here are pure ``DataFrame -> DataFrame``; :class:`SilverLoad`
adds the writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.rules import REASONS, with_reasons
from lakeshore.operators.incremental import (
    LANDING_ORDER, VERSIONS, keep_latest, mark_literal, since_watermark)
from lakeshore.plans.control import current_mark, next_control_rows
from lakeshore.plans.entities import EntitySpec
from lakeshore.sources.store import Lakehouse, from_micros, new_run_id, utc_now

#: Helper column of judged rows; like VERSIONS it never reaches a stored table.
IS_VALID = "_load_is_valid"


def trim_keys(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Trim the keys in place; their text as it landed stays as ``raw_<key>``."""
    raw = {f"raw_{k}": F.col(k) for k in spec.keys if k in spec.raw_columns}
    return df.withColumns(raw).withColumns({k: spec.cleansers[k](F.col(k)) for k in spec.keys})


def cleanse(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Apply the spec's cleansers in place; other columns pass through."""
    return df.withColumns({c: fn(F.col(c)) for c, fn in spec.cleansers.items()
                           if c in df.columns})


def silver_order(df: DataFrame, spec: EntitySpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver column order, then columns the spec does not name.  Only the
    load's own helper columns are left out, by their exact names."""
    helpers = {f"raw_{c}" for c in spec.raw_columns} | {REASONS, VERSIONS, IS_VALID}
    named = [c for c in spec.silver_columns if c in df.columns]
    others = [c for c in df.columns if c not in named and c not in extra and c not in helpers]
    return df.select(*named, *others, *[c for c in extra if c in df.columns])


def raw_copies(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keep the text of each column that will be cleansed; the keys' text was
    kept when they were trimmed."""
    return df.withColumns({f"raw_{c}": F.col(c) for c in spec.raw_columns if c in df.columns
                           and not (c in spec.keys and f"raw_{c}" in df.columns)})


def judge(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Cleanse and judge rows as they are (no dedup): cleansed columns, the
    raw text of each cleansed column as ``raw_<column>``, ``reject_reasons``
    and :data:`IS_VALID`."""
    judged = with_reasons(cleanse(raw_copies(df, spec), spec), spec.rules())
    return judged.withColumn(IS_VALID, F.size(REASONS) == 0)


def judged_increment(increment: DataFrame, spec: EntitySpec) -> DataFrame:
    """The rows a load judges: the newest version of every non-NULL trimmed
    key, plus every NULL-key row as often as it occurs.  :data:`VERSIONS` counts
    the increment rows each judged row stands for."""
    latest = keep_latest(trim_keys(increment, spec), spec.keys,
                         keep_null_keys=True, count_versions=True)
    return judge(latest, spec)


def without_spare_text(judged: DataFrame, spec: EntitySpec) -> DataFrame:
    """Judged rows with the raw text of rejected rows only, the ones whose raw text is
    kept.  Valid rows then take about half the space."""
    return judged.withColumns({f"raw_{c}": F.when(~F.col(IS_VALID), F.col(f"raw_{c}"))
                               for c in spec.raw_columns if f"raw_{c}" in judged.columns})


def cleansed_rows(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every bronze row cleansed column by column, without dedup or judging."""
    return silver_order(cleanse(bronze, spec), spec)


def valid_rows(judged: DataFrame, spec: EntitySpec) -> DataFrame:
    return silver_order(judged.where(IS_VALID), spec)


def rejected_rows(judged: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rejected rows with cleansed values, reasons and raw text."""
    rejected = judged.where(~F.col(IS_VALID))
    raws = tuple(f"raw_{c}" for c in spec.raw_columns if f"raw_{c}" in judged.columns)
    return silver_order(rejected, spec, extra=(REASONS, *raws))


def needed_columns(bronze: DataFrame, spec: EntitySpec, wanted) -> list[str]:
    """The bronze columns a plan over ``wanted`` silver columns must read:
    keys, the columns the rules judge, the landing order, and ``wanted``."""
    need = {*spec.keys, *(r.name for r in spec.rules()), *LANDING_ORDER, *wanted}
    return [c for c in bronze.columns if c in need]


def silver_table(bronze: DataFrame, spec: EntitySpec, mark: dt.datetime | None = None,
                 columns=None) -> DataFrame:
    """Silver after one load into an empty target, as a pure plan.  With
    ``columns``, only those silver columns are produced, and bronze is
    pruned to what they and the rules need before the dedup shuffle."""
    if columns is not None:
        bronze = bronze.select(*needed_columns(bronze, spec, columns))
    # Rows without a key are never valid, so they are dropped before the dedup,
    # which then groups by the key alone and leaves rows where joins want them.
    latest = keep_latest(trim_keys(since_watermark(bronze, mark), spec), spec.keys)
    silver = valid_rows(judge(latest, spec), spec)
    return silver if columns is None else silver.select(*[c for c in columns
                                                          if c in silver.columns])


def full_silver(bronze: DataFrame, spec: EntitySpec, columns=None) -> DataFrame:
    """Silver built from all of bronze (mark 1900-01-01)."""
    return silver_table(bronze, spec, None, columns)


def batch_id_for(spec: EntitySpec, mark: dt.datetime | None) -> str:
    """Batch identity from the source and the starting mark, so a retry of
    the same load replaces its own quarantine partition."""
    mark = mark or dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
    return f"{spec.source_name}-{mark.astimezone(dt.timezone.utc):%Y%m%d%H%M%S%f}"


@dataclass
class LoadCounts:
    rows_read: int = 0
    rows_after_dedup: int = 0
    rows_valid: int = 0
    rows_rejected: int = 0
    new_mark: dt.datetime | None = None


@dataclass
class SilverLoad:
    """One incremental load of one feed into a lakehouse, in explicit steps.

    :meth:`run` performs them all; the steps are public so a caller can
    resume or inspect a load.  Writes happen in the order silver, quarantine,
    control row, so the stored mark only advances after both data writes.
    """

    lake: Lakehouse
    spec: EntitySpec
    bronze: DataFrame | None
    run_id: str = field(default_factory=new_run_id)
    mark: dt.datetime | None = None
    upper: dt.datetime | None = None
    covered_from: dt.datetime | None = None
    batch_id: str | None = None
    #: Gives tables that must change with silver, from (lake, silver before, new rows).
    derive: Callable[[Lakehouse, DataFrame | None, DataFrame], dict[str, DataFrame]] | None = None
    staged: DataFrame | None = None
    counts: LoadCounts = field(default_factory=LoadCounts)

    @property
    def table_name(self) -> str:
        return f"silver_{self.spec.source_name}"

    def audit(self, status: str, error: str | None = None, with_counts: bool = False) -> None:
        c = self.counts if with_counts else LoadCounts()
        self.lake.audit.append_rows([{
            "run_id": self.run_id, "pipeline_name": self.spec.pipeline_name,
            "source_name": self.spec.source_name, "activity_name": self.spec.activity_name,
            "status": status, "error_message": error, "event_time": utc_now(),
            "rows_read": c.rows_read if with_counts else None,
            "rows_valid": c.rows_valid if with_counts else None,
            "rows_rejected": c.rows_rejected if with_counts else None}])

    def start(self) -> None:
        self.audit("Started")
        if self.mark is None:
            self.mark = current_mark(self.lake.control.read(), self.spec.source_name)
        if self.batch_id is None:
            self.batch_id = batch_id_for(self.spec, self.mark)

    def increment(self) -> DataFrame:
        """The bronze rows that this run loads."""
        rows = since_watermark(self.bronze, self.mark)
        return rows if self.upper is None else rows.where(
            F.col("ingestion_time") <= mark_literal(self.upper))

    def stage(self) -> DataFrame:
        """Judge the increment once and materialise it; counts, silver,
        quarantine and the new mark all come from these rows."""
        self.staged = self.lake.stage(self.spec.source_name, self.batch_id, self.run_id,
                                      without_spare_text(judged_increment(
                                          self.increment(), self.spec), self.spec))
        row = self.staged.agg(
            F.coalesce(F.sum(VERSIONS), F.lit(0)).alias("rows_read"),
            F.count(F.lit(1)).alias("rows_after_dedup"),
            F.count_if(IS_VALID).alias("rows_valid"),
            F.count_if(~F.col(IS_VALID)).alias("rows_rejected"),
            F.unix_micros(F.greatest(F.max("ingestion_time"), mark_literal(self.mark)))
            .alias("new_mark"),
        ).collect()[0]
        self.counts = LoadCounts(int(row.rows_read), int(row.rows_after_dedup),
                                 int(row.rows_valid), int(row.rows_rejected),
                                 from_micros(row.new_mark))
        return self.staged

    def write_silver(self) -> DataFrame:
        """Merge the valid rows into silver, together with the tables that follow it."""
        valid = valid_rows(self.staged, self.spec)
        derived = {} if self.derive is None else self.derive(
            self.lake, self.lake.read_table(self.table_name), valid)
        self.lake.merge_table(self.table_name, valid, self.spec.keys, self.run_id, derived)
        return self.silver()

    def write_quarantine(self) -> None:
        self.lake.write_quarantine(self.spec.source_name,
                                   rejected_rows(self.staged, self.spec), self.batch_id)

    def quarantine(self) -> DataFrame:
        """The source's whole quarantine, every batch."""
        schema = rejected_rows(self.staged, self.spec).withColumn("batch_id", F.lit("")).schema
        return self.lake.read_quarantine(self.spec.source_name, schema)

    def silver(self) -> DataFrame:
        return self.lake.read_table(self.table_name)

    def commit_mark(self) -> None:
        """Store the new mark; a mark never moves back."""
        control = self.lake.control.read()
        source = self.spec.source_name
        mark = max(self.counts.new_mark, current_mark(control, source))
        self.lake.control.append(next_control_rows(control, {source: mark},
                                                   run_ids={source: self.run_id}))

    def record_files(self) -> None:
        """Note the files of which every row is now loaded in the ledger, so that file
        tracking no longer lists them.  A file with a row behind the mark, which this
        load skips, stays off the ledger.  Reads two narrow columns of the feed."""
        if "source_file" not in self.bronze.columns:
            return
        stamp = F.col("ingestion_time")
        upper = F.lit(True) if self.upper is None else stamp <= mark_literal(self.upper)
        taken = F.coalesce((stamp > mark_literal(self.covered_from or self.mark)) & upper,
                           F.lit(False))
        files = (self.bronze.where(F.col("source_file").isNotNull())
                 .groupBy(F.col("source_file").alias("file_path"))
                 .agg(F.count(F.lit(1)).alias("row_count"),
                      F.max(stamp).alias("last_ingestion_time"), F.bool_and(taken).alias("whole"))
                 .where(F.col("whole") & (F.col("last_ingestion_time") > mark_literal(self.mark))))
        self.lake.record_files(self.spec.source_name, files, self.run_id, self.batch_id)

    def fail(self, error: str) -> None:
        self.audit("Failed", error=error)

    def run(self) -> LoadCounts:
        try:
            self.start()
            self.stage()
            self.write_silver()
            self.write_quarantine()
            self.record_files()
            self.commit_mark()
        except Exception as exc:
            self.fail(f"{type(exc).__name__}: {exc}")
            raise
        self.audit("Success", with_counts=True)
        return self.counts


def run_loads(lake: Lakehouse, loads: list[tuple[EntitySpec, DataFrame]],
              parallel: int = 5) -> list[tuple[SilverLoad, Exception | None]]:
    """Run independent loads of different sources side by side (their Spark
    jobs share the cluster); a failing load is audited and reported without
    stopping the others, and its mark stays where it was."""
    def one(item):
        spec, bronze = item
        load = SilverLoad(lake, spec, bronze)
        try:
            load.run()
        except Exception as exc:
            return load, exc
        return load, None

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(one, loads))


def run_silver_load(lake: Lakehouse, spec: EntitySpec, bronze: DataFrame,
                    mark: dt.datetime | None = None) -> SilverLoad:
    """Run one complete load; returns the finished load with its counts."""
    load = SilverLoad(lake, spec, bronze, mark=mark)
    load.run()
    return load
