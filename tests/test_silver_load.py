"""Multi-run load scenarios on small made-up bronze tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.plans.entities import INVENTORY, SALES
from lakeshore.plans.monitoring import track_files
from lakeshore.plans.silver import SilverLoad, judged_increment, rejected_rows
from lakeshore.sources.store import Lakehouse

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SALES_SCHEMA = ("order_id string, customer_id string, product_id string, store_id string, "
                "order_amount string, sales_channel string, order_timestamp string, "
                "channel_type string, ingestion_time timestamp, ingest_seq bigint, "
                "source_file string")


def sale(order_id, hours, seq, amount="10.00", customer="c1"):
    return (order_id, customer, "p1", "s1", amount, " Online ", "2024-01-01 10:00:00", None,
            T0 + dt.timedelta(hours=hours), seq, "landing/sales/f.parquet")


def bronze(spark, *rows):
    return spark.createDataFrame(list(rows), SALES_SCHEMA)


def silver(load):
    return {r.order_id: (r.order_amount, r.ingest_seq) for r in load.silver().collect()}


@pytest.fixture()
def lake(spark, lake_root):
    return Lakehouse(spark, lake_root)


def test_first_run_without_control_loads_everything(spark, lake):
    load = SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1), sale(" 2", 2, 2)))
    counts = load.run()
    assert silver(load) == {"1": (10.0, 1), "2": (10.0, 2)}
    assert (counts.rows_read, counts.rows_valid, counts.rows_rejected) == (2, 2, 0)
    assert counts.new_mark == T0 + dt.timedelta(hours=2)


def test_second_run_updates_one_and_inserts_one(spark, lake):
    SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1), sale("2", 2, 2))).run()
    later = bronze(spark, sale("1", 1, 1), sale("2", 2, 2), sale("2", 3, 3, "20.00"),
                   sale("3", 4, 4))
    load = SilverLoad(lake, SALES, later)
    counts = load.run()
    assert counts.rows_read == 2
    assert silver(load) == {"1": (10.0, 1), "2": (20.0, 3), "3": (10.0, 4)}


def test_row_at_the_mark_is_not_loaded_and_empty_batch_keeps_mark(spark, lake):
    SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1))).run()
    load = SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1), sale("9", 1, 9)))
    counts = load.run()
    assert counts.rows_read == 0 and counts.new_mark == T0 + dt.timedelta(hours=1)
    assert silver(load) == {"1": (10.0, 1)}


def test_all_rejected_keeps_silver_and_advances_mark(spark, lake):
    SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1))).run()
    load = SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1), sale("1", 2, 2, "N/A")))
    counts = load.run()
    assert counts.rows_rejected == 1 and counts.new_mark == T0 + dt.timedelta(hours=2)
    assert silver(load) == {"1": (10.0, 1)}


def test_invalid_newest_version_hides_valid_older_one(spark, lake):
    load = SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1), sale("1", 2, 2, "-5")))
    load.run()
    assert silver(load) == {}
    assert [r.reject_reasons for r in load.quarantine().collect()] == [["order_amount"]]


def test_same_versions_in_separate_batches_keep_the_valid_one(spark, lake):
    SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1))).run()
    load = SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1), sale("1", 2, 2, "-5")))
    load.run()
    assert silver(load) == {"1": (10.0, 1)}


def test_null_key_rows_are_all_quarantined(spark, lake):
    load = SilverLoad(lake, SALES, bronze(spark, sale(None, 1, 1), sale(None, 1, 1),
                                          sale(None, 2, 2), sale("1", 3, 3)))
    counts = load.run()
    q = load.quarantine()
    assert q.count() == 3 and counts.rows_after_dedup == 4 and counts.rows_read == 4
    assert {tuple(r.reject_reasons) for r in q.collect()} == {("order_id",)}


def test_retry_after_failure_replaces_its_quarantine_batch(spark, lake):
    rows = bronze(spark, sale("1", 1, 1, "N/A"), sale("2", 2, 2))
    first = SilverLoad(lake, SALES, rows)
    first.start()
    first.stage()
    first.write_silver()
    first.write_quarantine()
    first.fail("stopped")
    assert lake.control.read().count() == 0
    second = SilverLoad(lake, SALES, rows)
    second.run()
    assert second.batch_id == first.batch_id
    assert second.quarantine().count() == 1
    assert lake.control.read().count() == 1
    statuses = sorted(r.status for r in lake.audit.read().collect())
    assert statuses == ["Failed", "Started", "Started", "Success"]


def test_silver_keys_unique_and_counts_add_up(spark, lake):
    from tabledirs import tables_dir
    from lakeshore.sources.tables import TableSet
    ts = TableSet(spark, tables_dir("sf0.01"))
    load = SilverLoad(lake, INVENTORY, ts.read("bronze_inventory"))
    c = load.run()
    s = load.silver()
    assert s.count() == s.select("product_id", "store_id").distinct().count() == c.rows_valid
    assert c.rows_valid + c.rows_rejected == c.rows_after_dedup
    assert load.quarantine().count() == c.rows_rejected


def test_padded_and_plain_keys_are_one_key(spark, lake):
    load = SilverLoad(lake, SALES, bronze(spark, sale("7", 1, 1), sale(" 7", 2, 2, "20.00"),
                                          sale("7 ", 3, 3, "30.00")))
    counts = load.run()
    assert silver(load) == {"7": (30.0, 3)}
    assert (counts.rows_read, counts.rows_after_dedup) == (3, 1)


def test_silver_has_only_its_own_columns(spark, lake):
    load = SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1)))
    load.run()
    assert load.silver().columns == list(SALES.silver_columns)
    quarantine_cols = load.quarantine().columns
    assert "versions" not in quarantine_cols and "is_valid" not in quarantine_cols
    assert {"reject_reasons", "raw_order_amount", "batch_id"} <= set(quarantine_cols)


def test_overflowing_epoch_and_non_finite_amounts_are_rejected(spark, lake):
    rows = [sale("1", 1, 1, "NaN"), sale("2", 1, 2, "Infinity")]
    big = list(sale("3", 1, 3))
    big[6] = "9223372036854775807"
    load = SilverLoad(lake, SALES, bronze(spark, *rows, tuple(big)))
    load.run()
    reasons = {r.order_id: r.reject_reasons for r in load.quarantine().collect()}
    assert reasons == {"1": ["order_amount"], "2": ["order_amount"], "3": ["order_timestamp"]}


def test_dimension_holds_only_its_columns_and_null_updates_win(spark, lake):
    from lakeshore.plans import gold
    from lakeshore.plans.entities import STORES
    schema = ("store_id string, store_name string, store_type string, city string, "
              "province string, store_manager_name string, ingestion_time timestamp, "
              "ingest_seq bigint, source_file string")
    first = spark.createDataFrame([("1", "A", "mall", "X", "ON", "M", T0, 1, "f")], schema)
    gold.build_dimension(lake, "dim_store", first)
    second = spark.createDataFrame([("1", "A", "mall", None, "ON", "M", T0, 2, "f")], schema)
    out = gold.build_dimension(lake, "dim_store", second)
    assert out.columns == list(STORES.dim_columns)
    assert [tuple(r) for r in out.collect()] == [("1", "A", "mall", None, "ON", "M")]


def test_a_failing_source_does_not_stop_the_others(spark, lake):
    from lakeshore.plans.entities import STORES
    from lakeshore.plans.silver import run_loads
    good = bronze(spark, sale("1", 1, 1))
    # A made-up store feed without its landing stamp: the load cannot run.
    broken = spark.createDataFrame([("s1", "A", "mall")], "store_id string, store_name string, "
                                                          "store_type string")
    results = {load.spec.source_name: error for load, error in
               run_loads(lake, [(SALES, good), (STORES, broken)])}
    assert results["sales"] is None and results["stores"] is not None
    marks = {r.source_name for r in lake.control.read().collect()}
    assert marks == {"sales"}
    audit = {(r.source_name, r.status) for r in lake.audit.read().collect()}
    assert ("stores", "Failed") in audit and ("sales", "Success") in audit
    failed = [r for r in lake.audit.read().collect() if r.status == "Failed"]
    assert failed[0].error_message


def test_raw_text_survives_and_an_empty_retry_empties_its_batch(spark, lake_root):
    rows = [(" 7 ", "1", "1", "1", "bad", "note", dt.datetime(2024, 1, 1), 1, "f")]
    columns = ("order_id string, customer_id string, product_id string, store_id string, "
               "order_amount string, raw_payload string, ingestion_time timestamp, "
               "ingest_seq bigint, source_file string")
    bronze = (spark.createDataFrame(rows, columns)
              .withColumn("sales_channel", F.lit("web")).withColumn("order_timestamp", F.lit("12:30"))
              .withColumn("channel_type", F.lit(None).cast("string")))
    judged = judged_increment(bronze, SALES)
    row = rejected_rows(judged, SALES).first()
    assert (row.order_id, row.raw_order_id, row.raw_payload) == ("7", " 7 ", "note")
    assert row.order_timestamp is None
    lake = Lakehouse(spark, lake_root)
    lake.write_quarantine("sales", rejected_rows(judged, SALES), "b")
    assert lake.read_quarantine("sales").count() == 1
    lake.write_quarantine("sales", rejected_rows(judged, SALES).limit(0), "b")
    assert lake.read_quarantine("sales").count() == 0


def test_only_rejected_rows_are_staged_with_their_raw_text(spark, lake):
    load = SilverLoad(lake, SALES, bronze(spark, sale("1", 1, 1, "1,000.50"), sale(" 2 ", 2, 2, "bad")))
    load.run()
    staged = {r.order_id: (r.order_amount, r.raw_order_id, r.raw_order_amount) for r in load.staged.collect()}
    assert staged == {"1": (1000.5, None, None), "2": (None, " 2 ", "bad")}
    assert [r.raw_order_id for r in load.quarantine().collect()] == [" 2 "]


def test_a_load_records_its_files_once_it_succeeded(spark, lake, monkeypatch):
    feed = {"sales": bronze(spark, sale("1", 1, 1), sale("2", 2, 2))}
    broken = SilverLoad(lake, SALES, feed["sales"])
    monkeypatch.setattr(broken, "write_quarantine", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        broken.run()
    assert track_files(feed, lake.ledger.read()).count() == 1
    SilverLoad(lake, SALES, feed["sales"]).run()
    assert track_files(feed, lake.ledger.read()).count() == 0
    assert [r.row_count for r in lake.ledger.read().collect()] == [2]
