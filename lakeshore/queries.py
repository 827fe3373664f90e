"""Ready-made jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``bronze_sales.parquet``, ``watermark_control.parquet``, ...) and returns a
DataFrame.  Jobs that load or merge write into a fresh lakehouse folder under
the session's shared checkpoint folder and return what they wrote, read back;
reports are pure plans over the silver and gold layers built from bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators.incremental import (
    DEFAULT_WATERMARK, LANDING_ORDER, since_watermark, up_to_watermark)
from lakeshore.operators.merge import upsert, upsert_columns
from lakeshore.plans import (
    catchup, companions, customers, forecast, gold, monitoring, propensity, quality, recovery, refresh,
    repurchase, reports, totals, warehouse)
from lakeshore.plans.control import current_mark
from lakeshore.plans.entities import ALL_SPECS, CUSTOMERS, INVENTORY, PRODUCTS, SALES, SPECS, STORES
from lakeshore.plans.silver import (
    SilverLoad, cleansed_rows, full_silver, run_loads, silver_table)
from lakeshore.sources.landing import land_bronze
from lakeshore.sources.store import Lakehouse, flat_schema, local_rows
from lakeshore.sources.tables import TableSet


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    session.prepare(spark)
    return TableSet(spark, tables_dir)


def new_lakehouse(spark: SparkSession, ts: TableSet, label: str) -> Lakehouse:
    """A fresh lakehouse whose histories start from the given tables."""
    return Lakehouse(spark, session.run_folder(spark, label),
                     control_seed=ts.path("watermark_control"),
                     audit_seed=ts.path("run_audit"), ledger_seed=ts.path("file_ledger"))


def feeds(ts: TableSet) -> dict[str, DataFrame]:
    return {s.source_name: ts.read(s.bronze_table) for s in ALL_SPECS}


def stored_mark(ts: TableSet, source: str):
    return current_mark(ts.read("watermark_control"), source)


# -- silver loads -------------------------------------------------------------

def _silver_load(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    spec = SPECS[source]
    lake = new_lakehouse(spark, ts, f"silver-{source}")
    load = SilverLoad(lake, spec, ts.read(spec.bronze_table))
    load.run()
    return load.silver()


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_load(spark, tables_dir, "customers")


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_load(spark, tables_dir, "products")


def silver_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_load(spark, tables_dir, "stores")


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_load(spark, tables_dir, "sales")


def silver_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_load(spark, tables_dir, "inventory")


def metadata_driven_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five loads from their specs; a failing source does not stop the
    others and leaves its mark alone.  One summary row per source."""
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "all-sources")
    rows = []
    for load, error in run_loads(lake, [(s, ts.read(s.bronze_table)) for s in ALL_SPECS]):
        c = load.counts
        if error is not None:
            rows.append((load.spec.source_name, load.mark, None, None, None, None, load.mark))
        else:
            rows.append((load.spec.source_name, load.mark, c.rows_read, c.rows_after_dedup,
                         c.rows_valid, c.rows_rejected, c.new_mark))
    return local_rows(spark, rows, flat_schema(
        "source_name string, previous_mark timestamp, rows_read bigint, rows_after_dedup bigint, "
        "rows_valid bigint, rows_rejected bigint, new_mark timestamp"))


def advance_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every source, each appending its new mark after its writes, and
    return the control history."""
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "advance")
    for _, error in run_loads(lake, [(s, ts.read(s.bronze_table)) for s in ALL_SPECS]):
        if error is not None:
            raise error
    return lake.control.read()


def audit_run_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit events one sales load writes about itself."""
    ts = tables(spark, tables_dir)
    lake = Lakehouse(spark, session.run_folder(spark, "audit"),
                     control_seed=ts.path("watermark_control"))
    SilverLoad(lake, SALES, ts.read("bronze_sales")).run()
    return lake.audit.read().select("run_id", "source_name", "status", "event_time",
                                    "rows_read", "rows_valid", "rows_rejected")


def sales_load_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sales load interrupted after its silver and quarantine writes, then
    rerun from the same stored mark; returns the quarantine afterwards."""
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "retry")
    bronze = ts.read("bronze_sales")
    first = SilverLoad(lake, SALES, bronze)
    first.start()
    first.stage()
    first.write_silver()
    first.write_quarantine()
    first.fail("interrupted before the control row was written")
    second = SilverLoad(lake, SALES, bronze)
    second.run()
    return second.quarantine().select("batch_id", "order_id", "ingest_seq", "reject_reasons")


def quarantine_batch_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory load run twice from the same stored mark; the second run
    replaces the first one's quarantine batch."""
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "requarantine")
    bronze = ts.read("bronze_inventory")
    first = SilverLoad(lake, INVENTORY, bronze)
    first.run()
    again = SilverLoad(lake, INVENTORY, bronze, mark=first.mark)
    again.run()
    return again.quarantine().select(
        "batch_id", "product_id", "store_id", "ingest_seq", "reject_reasons",
        "raw_available_quantity")


def late_sales_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales that earlier loads saw, then recover those they missed; returns
    the orders that this added or replaced."""
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "late-sales")
    bronze, mark = ts.read("bronze_sales"), stored_mark(ts, "sales")
    seen, _ = recovery.split_by_ledger(bronze, lake.ledger.read(), "sales", mark)
    lake.commit_table("silver_sales", full_silver(seen, SALES))
    return recovery.recover_late_rows(lake, SALES, bronze, mark)


def multi_batch_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "catch-up")
    return catchup.run_catch_up(lake, SALES, ts.read("bronze_sales"), stored_mark(ts, "sales"))


def staged_customers_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "staged-customers")
    return warehouse.staged_customers(lake, ts.path("bronze_customers"))


def staged_inventory_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "staged-inventory")
    return warehouse.staged_inventory(lake, ts.path("bronze_inventory"))


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sales extract (its business columns) in a new bronze folder,
    stamping each row; returns the landed rows."""
    ts = tables(spark, tables_dir)
    extract = ts.read("bronze_sales").drop("ingestion_time", "ingest_seq", "source_file")
    root = session.run_folder(spark, "landing")
    return land_bronze(spark, extract, f"{root}/bronze_sales", "sales")


# -- plan views of the loads ------------------------------------------------

def sales_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return since_watermark(ts.read("bronze_sales"), stored_mark(ts, "sales"))


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return quality.latest_versions(ts.read("bronze_sales"), SALES)


def latest_inventory_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return quality.latest_versions(ts.read("bronze_inventory"), INVENTORY)


def sales_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return quality.sales_reject_reasons(ts.read("bronze_sales"), stored_mark(ts, "sales"))


def customer_rejects_by_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return quality.customer_rejects_by_difference(ts.read("bronze_customers"),
                                                  stored_mark(ts, "customers"))


def hidden_valid_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return quality.hidden_valid_versions(ts.read("bronze_sales"), stored_mark(ts, "sales"))


def email_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.email_rejects(tables(spark, tables_dir).read("bronze_customers"))


def _cleanse(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    spec = SPECS[source]
    return cleansed_rows(tables(spark, tables_dir).read(spec.bronze_table), spec)


def customer_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleanse(spark, tables_dir, "customers")


def product_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleanse(spark, tables_dir, "products")


def store_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleanse(spark, tables_dir, "stores")


def sales_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleanse(spark, tables_dir, "sales")


def inventory_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cleanse(spark, tables_dir, "inventory")
    return df.select("inventory_id", "product_id", "store_id",
                     *[c for c in df.columns if c not in ("inventory_id", "product_id", "store_id")])


# -- merges -------------------------------------------------------------------

def _before_and_after(ts: TableSet, source: str) -> tuple[DataFrame, DataFrame]:
    """Silver as of the stored mark, and the next load's valid rows."""
    spec = SPECS[source]
    bronze = ts.read(spec.bronze_table)
    mark = stored_mark(ts, source)
    target = silver_table(up_to_watermark(bronze, mark), spec, DEFAULT_WATERMARK)
    batch = silver_table(bronze, spec, mark)
    return target, batch


def upsert_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, batch = _before_and_after(tables(spark, tables_dir), "sales")
    return upsert(target, batch, SALES.keys)


def upsert_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, batch = _before_and_after(tables(spark, tables_dir), "inventory")
    return upsert(target, batch, INVENTORY.keys)


def upsert_dim_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, batch = _before_and_after(tables(spark, tables_dir), "customers")
    return upsert_columns(target, batch, CUSTOMERS.keys, CUSTOMERS.dim_columns)


# -- gold -----------------------------------------------------------------------

def _dim(ts: TableSet, spec) -> DataFrame:
    return full_silver(ts.read(spec.bronze_table), spec, spec.dim_columns)


def _dims(ts: TableSet) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _dim(ts, CUSTOMERS), _dim(ts, PRODUCTS), _dim(ts, STORES)


def _fact(ts: TableSet, columns=None) -> DataFrame:
    """The sales fact built from bronze; ``columns`` narrows it (and the
    bronze scan) to what a report uses."""
    wanted = list(columns or (*gold.FACT_COLUMNS, *gold.OPTIONAL_FACT_COLUMNS))
    return full_silver(ts.read("bronze_sales"), SALES, wanted)


def _inventory(ts: TableSet) -> DataFrame:
    return full_silver(ts.read("bronze_inventory"), INVENTORY,
                       [c for c in INVENTORY.silver_columns if c != "source_file"])


def _build_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    spec = gold.DIMENSION_SPECS[name]
    lake = new_lakehouse(spark, ts, name)
    return gold.build_dimension(lake, name, full_silver(ts.read(spec.bronze_table), spec,
                                                        spec.dim_columns))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build_dimension(spark, tables_dir, "dim_customer")


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build_dimension(spark, tables_dir, "dim_product")


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build_dimension(spark, tables_dir, "dim_store")


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    lake = new_lakehouse(spark, ts, "fact")
    return gold.build_fact(lake, _fact(ts))


def enriched_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return gold.enriched_fact(_fact(ts), *_dims(ts))


def sales_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact as it was when its orders were placed: later moves and price changes
    don't change it."""
    ts = tables(spark, tables_dir)
    versions = [customers.valid_versions(ts.read(spec.bronze_table), spec, columns)
                for spec, columns in (
                    (CUSTOMERS, ["customer_id", "province", "is_loyalty_member"]),
                    (PRODUCTS, ["product_id", "product_category", "unit_price"]),
                    (STORES, ["store_id", "store_type", "province"]))]
    return gold.fact_at_order_time(_fact(ts, gold.FACT_COLUMNS), *versions)


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return gold.orphan_sales(_fact(ts), *_dims(ts))


# -- reports ----------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver once, refresh gold from it, and answer the four dashboard
    reports from the stored tables: one row per report and group."""
    ts = tables(spark, tables_dir)
    lake = Lakehouse(spark, session.run_folder(spark, "dashboard"))
    for _, error in run_loads(lake, [(spec, ts.read(spec.bronze_table))
                                     for spec in (CUSTOMERS, PRODUCTS, STORES, SALES)]):
        if error is not None:
            raise error
    return reports.dashboards(**gold.refresh_gold(lake)).select(
        F.col("dashboard").alias("report"), "item", "revenue", "order_count")


def running_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dashboards from totals that two sales loads kept current: what the stored
    mark covers, then what is new."""
    ts = tables(spark, tables_dir)
    lake = Lakehouse(spark, session.run_folder(spark, "running-totals"))
    bronze = ts.read("bronze_sales")
    for upper in (stored_mark(ts, "sales"), None):
        SilverLoad(lake, SALES, bronze, upper=upper, derive=totals.follow_sales).run()
    dim_cust, _, dim_st = _dims(ts)
    return totals.current_dashboards(lake.read_table(totals.TOTALS_TABLE), dim_cust, dim_st)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole nightly run over all five feeds, into an empty warehouse: what the
    stored marks cover, then what is new, then gold and the four dashboards."""
    ts = tables(spark, tables_dir)
    return refresh.refresh_warehouse(new_lakehouse(spark, ts, "warehouse"), feeds(ts))


def sales_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.sales_by_province(_fact(ts), _dims(ts)[2])


def sales_by_customer_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.sales_by_customer_province(_fact(ts), _dims(ts)[0])


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.top_customers(_fact(ts), _dims(ts)[0])


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.top_stores(_fact(ts), _dims(ts)[2])


def yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_sales(_fact(tables(spark, tables_dir), gold.FACT_COLUMNS))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sales(_fact(tables(spark, tables_dir)))


def monthly_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales_by_store(_fact(tables(spark, tables_dir)))


def sales_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_channel(_fact(tables(spark, tables_dir)))


def channel_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_mix_by_month(_fact(tables(spark, tables_dir)))


def companion_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.companion_products(_fact(tables(spark, tables_dir),
                                               ["order_id", "customer_id", "product_id"]))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.history(tables(spark, tables_dir).read("bronze_customers"), CUSTOMERS)


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.identities(_dim(tables(spark, tables_dir), CUSTOMERS))


def person_golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    accounts = full_silver(ts.read("bronze_customers"), CUSTOMERS, [*CUSTOMERS.dim_columns, *LANDING_ORDER])
    return customers.golden_records(accounts, _fact(ts, gold.FACT_COLUMNS))


def repurchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repurchase.repurchase_propensity(_fact(tables(spark, tables_dir),
                                                  ["customer_id", "order_timestamp"]))


def dashboard_month_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return totals.dashboard_month_ends(*map(ts.read, ("bronze_sales", "bronze_customers", "bronze_stores")))


def loyalty_revenue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.loyalty_revenue_split(_fact(ts), _dims(ts)[0])


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(_fact(tables(spark, tables_dir)))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_customers_by_month(_dims(tables(spark, tables_dir))[0])


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_customer_rate(_fact(tables(spark, tables_dir)))


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.buyer_cohort_retention(_fact(tables(spark, tables_dir), gold.FACT_COLUMNS))


def store_type_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.store_type_performance(_fact(ts), _dims(ts)[2])


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.customer_profile(_fact(ts), _dims(ts)[0])


def rfm_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rfm_customer_segments(_fact(tables(spark, tables_dir)))


def stock_position_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stock_position_by_store(_inventory(tables(spark, tables_dir)))


def low_stock_alerts(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    ts = tables(spark, tables_dir)
    _, dim_prod, dim_st = _dims(ts)
    return reports.low_stock_alerts(_inventory(ts), dim_prod, dim_st, threshold)


def inventory_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    _, dim_prod, dim_st = _dims(ts)
    return reports.inventory_orphans(_inventory(ts), dim_prod, dim_st)


def sales_without_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return reports.sales_without_inventory(_fact(ts), _inventory(ts))


def inventory_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.inventory_status_conflicts(_inventory(tables(spark, tables_dir)))


def loyalty_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return propensity.loyalty_propensity(_fact(ts), _dims(ts)[0])


# -- monitoring ------------------------------------------------------------------

def current_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.current_watermarks(tables(spark, tables_dir).read("watermark_control"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.run_summary(tables(spark, tables_dir).read("run_audit"))


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.failed_runs(tables(spark, tables_dir).read("run_audit"))


def track_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return monitoring.track_files(feeds(ts), ts.read("file_ledger"))


def file_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return monitoring.file_row_reconciliation(feeds(ts), ts.read("file_ledger"))


def late_rows_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return monitoring.late_rows_skipped(feeds(ts), ts.read("watermark_control"),
                                        ts.read("file_ledger"))


def watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return monitoring.watermark_lag(feeds(ts), ts.read("watermark_control"))


def silver_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return monitoring.silver_freshness(
        feeds(ts), {s.source_name: stored_mark(ts, s.source_name) for s in ALL_SPECS})


def landing_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.landing_volume_by_day(feeds(tables(spark, tables_dir)))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = tables(spark, tables_dir)
    return quality.reject_reason_summary(
        feeds(ts), {s.source_name: stored_mark(ts, s.source_name) for s in ALL_SPECS})


def reject_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_repairs(feeds(tables(spark, tables_dir)))


def bronze_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_quality_profile(feeds(tables(spark, tables_dir)))


def duplicate_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_versions_report(feeds(tables(spark, tables_dir)))


def key_whitespace_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_whitespace_collisions(feeds(tables(spark, tables_dir)))


def province_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.province_code_audit(tables(spark, tables_dir).read("bronze_customers"))


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_change_history(tables(spark, tables_dir).read("bronze_products"))
