"""Jobs without a SQL statement, checked against exact or brute-force answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tabledirs import tables_dir
from lakeshore import queries as Q
from lakeshore.plans import catchup
from lakeshore.plans.entities import SALES
from lakeshore.plans.silver import SilverLoad
from lakeshore.sources.store import Lakehouse

SF = tables_dir("sf0.01")


@pytest.fixture(scope="module")
def fact(spark):
    return Q._fact(Q.tables(spark, SF))


def test_propensity_no_worse_than_the_prior(spark):
    ts = Q.tables(spark, SF)
    model = Q.propensity.fit_propensity(Q._fact(ts), Q._dims(ts)[0])
    labelled = model.scored.where(F.col("is_loyalty_member").isNotNull())
    train_share = (labelled.where(~F.col("held_out"))
                   .agg(F.avg(F.col("is_loyalty_member").cast("double"))).collect()[0][0])
    held = labelled.where(F.col("held_out"))
    majority = train_share >= 0.5
    prior_accuracy = held.agg(F.avg((F.col("is_loyalty_member") == F.lit(majority))
                                    .cast("double"))).collect()[0][0]
    assert model.holdout_rows == held.count() > 0
    assert model.holdout_accuracy >= prior_accuracy - 0.02
    scored = model.scored.collect()
    assert all(0.0 <= r.propensity <= 1.0 for r in scored)
    assert len(scored) == Q.customer_lifetime_value(spark, SF).count()


def test_propensity_finds_a_planted_signal(spark):
    # Made-up customers: members shop online and often, others in store and rarely.
    import random
    rnd = random.Random(3)
    sales, dims = [], []
    base = dt.datetime(2024, 1, 1)
    for i in range(400):
        member = i % 2 == 0
        cid = f"c{i}"
        dims.append((cid, member))
        for j in range(rnd.randint(6, 12) if member else rnd.randint(1, 4)):
            channel = "online" if (member and rnd.random() < 0.9) or rnd.random() < 0.1 else "store"
            sales.append((f"o{i}-{j}", cid, f"p{j % 5}", "s1", base + dt.timedelta(days=j * 9),
                          float(rnd.randint(5, 50)), None, channel))
    fact = spark.createDataFrame(sales, "order_id string, customer_id string, product_id string, "
                                        "store_id string, order_timestamp timestamp, "
                                        "order_amount double, channel_type string, "
                                        "sales_channel string")
    dim = spark.createDataFrame(dims, "customer_id string, is_loyalty_member boolean")
    model = Q.propensity.fit_propensity(fact, dim)
    assert model.holdout_rows > 40
    assert model.holdout_accuracy >= 0.85


def test_catch_up_equals_loading_day_by_day(spark, lake_root):
    # Three landing days, made up for the test: a valid version, then an
    # invalid successor on a later day, a key whose newest same-day version
    # is invalid, and a row exactly at midnight.
    t = lambda d, h: dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    schema = ("order_id string, customer_id string, product_id string, store_id string, "
              "order_amount string, sales_channel string, order_timestamp string, "
              "channel_type string, ingestion_time timestamp, ingest_seq bigint, "
              "source_file string")
    def row(k, when, seq, amount="5"):
        return (k, "c", "p", "s", amount, "web", "2024-01-01", None, when, seq, "f")
    rows = [row("a", t(1, 5), 1), row("a", t(2, 5), 2, "N/A"), row("b", t(1, 6), 3),
            row("b", t(1, 7), 4, "-1"), row("c", t(2, 0), 5), row("c", t(2, 0), 5),
            row(" c", t(3, 1), 6, "9"), row(None, t(3, 2), 7)]
    bronze = spark.createDataFrame(rows, schema)
    mark = dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)
    fast = catchup.run_catch_up(Lakehouse(spark, lake_root + "-a"), SALES, bronze, mark)
    slow_lake = Lakehouse(spark, lake_root + "-b")
    previous = mark
    for end in (t(2, 0), t(3, 0), t(4, 0)):
        day = bronze.where((F.col("ingestion_time") > previous) & (F.col("ingestion_time") <= end))
        SilverLoad(slow_lake, SALES, day, mark=previous).run()
        previous = end
    slow = slow_lake.read_table("silver_sales")
    key = lambda r: r.order_id
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, slow.collect()), key=str)
    assert {r.order_id: r.order_amount for r in fast.collect()} == {"a": 5.0, "c": 9.0}


def test_retry_leaves_what_one_clean_run_leaves(spark):
    retried = Q.sales_load_retry(spark, SF)
    clean = Q.sales_reject_reasons(spark, SF)
    assert retried.count() == clean.count()
    assert retried.select("batch_id").distinct().count() == 1
    key = ["order_id", "ingest_seq", "reject_reasons"]
    assert sorted(map(tuple, retried.select(*key).collect()), key=str) == \
        sorted(map(tuple, clean.select(*key).collect()), key=str)


def test_replaced_quarantine_batch_has_one_runs_rejects(spark):
    q = Q.quarantine_batch_replace(spark, SF)
    ts = Q.tables(spark, SF)
    load = SilverLoad(Q.new_lakehouse(spark, ts, "one-run"), Q.INVENTORY,
                      ts.read("bronze_inventory"))
    counts = load.run()
    assert q.count() == counts.rows_rejected
    assert q.select("batch_id").distinct().count() == 1


def test_metadata_driven_load_counts_add_up(spark):
    rows = {r.source_name: r for r in Q.metadata_driven_load(spark, SF).collect()}
    assert set(rows) == {"customers", "products", "stores", "sales", "inventory"}
    for r in rows.values():
        assert r.rows_valid + r.rows_rejected == r.rows_after_dedup <= r.rows_read
        assert r.new_mark >= r.previous_mark
    assert rows["sales"].rows_valid == Q.silver_sales(spark, SF).count()


def test_advance_watermark_appends_one_newer_row_per_source(spark):
    ts = Q.tables(spark, SF)
    before = ts.read("watermark_control")
    after = Q.advance_watermark(spark, SF)
    assert after.count() == before.count() + 5
    newest = before.agg(F.max("updated_at")).collect()[0][0]
    added = after.exceptAll(before).collect()
    assert len(added) == 5 and all(r.updated_at > newest for r in added)
    assert {r.pipeline_name for r in added} == {f"load_{r.source_name}_silver" for r in added}
    current = {r.source_name: r.last_watermark_value for r in Q.current_watermarks(spark, SF).collect()}
    for r in added:
        old = current[r.source_name] or dt.datetime(1900, 1, 1)
        assert r.last_watermark_value >= old


def test_audit_records_of_one_load(spark):
    rows = sorted(Q.audit_run_records(spark, SF).collect(), key=lambda r: r.event_time)
    assert [r.status for r in rows] == ["Started", "Success"]
    assert rows[0].run_id == rows[1].run_id and rows[0].rows_read is None
    silver = Q.silver_sales(spark, SF).count()
    assert rows[1].rows_valid == silver
    assert rows[1].rows_read == Q.sales_increment(spark, SF).count()


def test_typed_exports_follow_silver(spark):
    customers = Q.staged_customers_export(spark, SF)
    assert dict(customers.dtypes)["customer_id"] == "int"
    assert dict(customers.dtypes)["registration_date"] == "timestamp"
    assert customers.count() == Q.silver_customers(spark, SF).count()
    inventory = Q.staged_inventory_export(spark, SF)
    assert [c for c, _ in inventory.dtypes] == ["inventory_id", "product_id", "store_id",
                                                "available_quantity", "last_restock_date",
                                                "inventory_status"]
    assert inventory.count() == Q.silver_inventory(spark, SF).count()


def test_landing_round_trip_keeps_every_row(spark):
    ts = Q.tables(spark, SF)
    landed = Q.bronze_landing(spark, SF)
    business = [c for c in landed.columns if c not in ("ingestion_time", "ingest_seq", "source_file")]
    src = ts.read("bronze_sales").select(*business)
    assert landed.count() == src.count()
    assert landed.select(*business).exceptAll(src).count() == 0
    assert landed.select("ingest_seq").distinct().count() == landed.count()
    assert landed.select("source_file").distinct().count() == 1


def test_dashboard_from_stored_gold_equals_the_reports_from_bronze(spark):
    refreshed = Q.dashboard_refresh(spark, SF)
    assert not any("bronze_" in path for path in refreshed.inputFiles())
    got = {(r.report, r.item): (r.revenue, r.order_count) for r in refreshed.collect()}
    expected = {}
    for name, item in (("sales_by_province", "province"), ("top_customers", "customer_id"),
                       ("top_stores", "store_id"), ("yearly_sales", "year")):
        for r in getattr(Q, name)(spark, SF).collect():
            key = None if r[item] is None else str(r[item])
            expected[name, key] = r.revenue, r.order_count
    assert got == expected
