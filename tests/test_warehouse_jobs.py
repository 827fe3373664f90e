"""Jobs over a whole warehouse and over customers, on small made-up tables with
answers worked out by hand or by plain definitions."""

import datetime as dt
import random

import pytest

from test_silver_load import T0, bronze, sale
from tabledirs import tables_dir
from lakeshore import queries as Q
from lakeshore.operators.sequence import value_in_force
from lakeshore.operators.shared_values import group_by_shared_values
from lakeshore.plans import catchup, customers, gold, quality, recovery, refresh, reports, totals
from lakeshore.plans.companions import companion_products
from lakeshore.plans.entities import CUSTOMERS, SALES
from lakeshore.plans.forecast import demand_forecast
from lakeshore.plans.repurchase import repurchase_propensity
from lakeshore.plans.silver import SilverLoad, silver_table
from lakeshore.sources import store
from lakeshore.sources.store import CONTROL_SCHEMA, Lakehouse


def in_file(row, name):
    return (*row[:-1], name)


def test_only_wholly_loaded_files_enter_the_ledger(spark, lake_root):
    lake = Lakehouse(spark, lake_root)
    rows = [in_file(sale("1", 1, 1), "seen"), in_file(sale("2", 1, 2), "both"),
            in_file(sale("3", 5, 3), "both"), in_file(sale("4", 5, 4), "new")]
    mark = T0 + dt.timedelta(hours=2)
    for _ in range(2):
        SilverLoad(lake, SALES, bronze(spark, *rows), mark=mark).run()
        assert [(r.file_path, r.row_count) for r in lake.ledger.read().collect()] == [("new", 1)]


def test_feeds_may_have_columns_named_like_a_loads_own(spark):
    feed = bronze(spark, sale("1", 1, 1)).selectExpr("*", "'x' AS is_valid", "7 AS versions")
    row = silver_table(feed, SALES).first()
    assert (row.is_valid, row.versions) == ("x", 7)


def test_a_catch_up_without_rejects_empties_its_old_batches(spark, lake_root):
    lake = Lakehouse(spark, lake_root)
    good, bad = sale("1", 1, 1), sale("2", 30, 2, amount="-1")
    catchup.run_catch_up(lake, SALES, bronze(spark, good, bad), T0)
    assert lake.read_quarantine("sales").count() == 1
    catchup.run_catch_up(lake, SALES, bronze(spark, good, sale("2", 30, 2)), T0)
    assert lake.read_quarantine("sales").count() == 0
    assert [r.status for r in lake.audit.read().orderBy("event_time").collect()] == [
        "Started", "Success"] * 2


def test_late_rows_fill_gaps_and_never_overwrite_newer_ones(spark, lake_root):
    lake = Lakehouse(spark, lake_root)
    stored = [in_file(sale("1", 2, 20), "a"), in_file(sale("2", 2, 21), "a")]
    SilverLoad(lake, SALES, bronze(spark, *stored)).run()
    late = [sale("1", 1, 1, "99"), sale("2", 2, 22, "50"), sale(" 3", 1, 3, "7"),
            sale("3", 1, 4, "N/A"), sale(None, 1, 5)]
    beyond = in_file(sale("4", 9, 30), "straddling")
    feed = bronze(spark, *stored, *[in_file(r, "late") for r in [*late, late[1]]],
                  in_file(sale("5", 1, 6), "straddling"), beyond)
    mark = T0 + dt.timedelta(hours=2)
    found = recovery.recover_late_rows(lake, SALES, feed, mark).collect()
    assert {(r.order_id, r.action, r.order_amount) for r in found} == {
        ("2", "replaced", 50.0), ("3", "added", 7.0), ("5", "added", 10.0)}
    after = {r.order_id: r.order_amount for r in lake.read_table("silver_sales").collect()}
    assert after == {"1": 10.0, "2": 50.0, "3": 7.0, "5": 10.0}
    assert {r.ingest_seq: r.reject_reasons for r in lake.read_quarantine("sales").where(
        "reject_reasons IS NOT NULL").collect()} == {4: ["order_amount"], 5: ["order_id"]}
    assert {r.file_path for r in lake.ledger.read().collect()} == {"a", "late"}
    marks = lake.control.read().count()
    assert recovery.recover_late_rows(lake, SALES, feed, mark).count() == 0
    assert lake.control.read().count() == marks


@pytest.mark.parametrize("stop", ["write_quarantine", "record_files", "commit_mark", "gold"])
def test_a_stopped_refresh_finishes_when_started_again(spark, lake_root, monkeypatch, stop):
    seed = f"{lake_root}-control"
    spark.createDataFrame([("sales", "p", T0 + dt.timedelta(hours=3), "r", T0)],
                          CONTROL_SCHEMA).write.parquet(seed)
    lake = Lakehouse(spark, lake_root, control_seed=seed)
    # The older version of order 1 is valid, its successor after the mark is not.
    feed = {"sales": bronze(spark, sale("1", 1, 1, "5"), sale("1", 4, 2, "N/A"), sale("2", 5, 3))}
    monkeypatch.setattr(gold, "refresh_gold", lambda lake: {
        "fact_sales": gold.build_fact(lake, lake.read_table("silver_sales")),
        **{name: lake.read_table(name) for name in gold.DIMENSION_SPECS}})
    with monkeypatch.context() as broken:
        target = (gold, "build_fact") if stop == "gold" else (SilverLoad, stop)
        broken.setattr(*target, lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_warehouse(lake, feed)
    rows = refresh.refresh_warehouse(Lakehouse(spark, lake_root, control_seed=seed), feed).collect()
    assert {(r.dashboard, r.item, float(r.revenue), r.order_count) for r in rows} == {
        ("sales_by_province", None, 15.0, 2), ("top_customers", "c1", 15.0, 2),
        ("top_stores", "s1", 15.0, 2), ("yearly_sales", "2024", 15.0, 2)}
    assert lake.read_quarantine("sales").count() == 1


def test_without_marks_the_refresh_equals_the_four_reports(spark, lake_root):
    ts = Q.tables(spark, tables_dir("sf0.001"))
    got = refresh.refresh_warehouse(Lakehouse(spark, lake_root), Q.feeds(ts))
    want = reports.dashboards(Q._fact(ts), Q._dims(ts)[0], Q._dims(ts)[2])
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_groups_follow_chains_of_any_length(spark):
    dice = random.Random(8)
    names = [f"{i:04d}" for i in range(300)]
    edges = [(a, f"next {i}") for i, pair in enumerate(zip(names[:100], names[1:101], strict=True))
             for a in pair]                                                     # one long chain
    edges += [(n, "shared by many") for n in names[150:250]]
    edges += [(dice.choice(names[250:]), f"v{dice.randrange(40)}") for _ in range(60)]
    edges += [("alone", None), (None, "next 3"), edges[0]]
    group = {a: a for a, _ in edges if a}
    for _ in range(110):
        least = {}
        for a, v in edges:
            if a and v:
                least[v] = min(least.get(v, a), group[a])
        group = {a: min([group[a], *(least[v] for b, v in edges if b == a and v)]) for a in group}
    found = group_by_shared_values(spark.createDataFrame(edges, "who string, what string"),
                                   "who", "what")
    assert {r.who: r.group for r in found.collect()} == group


def test_periods_end_where_attributes_change(spark):
    def version(city, hours, seq, name="ann lee", key="7"):
        return (key, name, "a@b.ca", city, "ON", "2020-01-01", "1", T0 + dt.timedelta(hours=hours), seq)
    rows = [version("York", 1, 1), version(" york ", 30, 2), version("Hull", 31, 3),
            version("Hull", 31, 3), version(None, 90, 4, name=None), version("York", 99, 5, key=" 7")]
    feed = spark.createDataFrame(rows, "customer_id string, full_name string, email_address string, "
                                 "city string, province string, registration_date string, "
                                 "is_loyalty_member string, ingestion_time timestamp, ingest_seq long")
    found = customers.history(feed, CUSTOMERS).orderBy("period").selectExpr(
        "period", "city", "timestampdiff(hour, timestamp'2024-01-01', valid_from) AS since",
        "timestampdiff(hour, timestamp'2024-01-01', valid_to) AS until", "is_current")
    assert [tuple(r) for r in found.collect()] == [
        (1, "York", 1, 31, False), (2, "Hull", 31, 99, False), (3, "York", 99, None, True)]


def test_pairs_of_a_heavy_buyer_are_complete_in_blocks(spark):
    dice = random.Random(3)
    rows = [("heavy", f"p{i}") for i in range(40)] + [("9000001", "p1"), ("9000001", "p2")]
    rows += [(f"c{dice.randrange(30)}", f"p{dice.randrange(45)}") for _ in range(200)]
    fact = spark.createDataFrame(rows, "customer_id string, product_id string")
    whole, blocks = (sorted(map(tuple, companion_products(fact, block=b).collect()))
                     for b in (1000, 7))
    assert whole == blocks
    buyers = {p: {c for c, q in rows if q == p and c != "9000001"} for _, p in rows}
    for product, rank, companion, shared, share in whole:
        assert shared == len(buyers[product] & buyers[companion])
        assert share == shared / len(buyers[product]) and rank <= 10


def test_a_sale_keeps_the_attributes_of_its_time(spark):
    def at(hours):
        return T0 + dt.timedelta(hours=hours)
    moves = spark.createDataFrame(
        [("a", at(10), 1, "ON"), ("a", at(10), 2, "QC"), ("a", at(12), 3, None), ("a", at(300), 4, "BC"),
         ("b", at(50), 5, "AB")], "who string, since timestamp, seq long, place string")
    asked = {("a", at(1)): "ON", ("a", at(10)): "QC", ("a", at(11)): "QC", ("a", at(13)): None,
             ("a", at(200)): None, ("a", at(300)): "BC", ("a", at(999)): "BC", ("b", at(0)): "AB",
             ("c", at(5)): None, (None, at(5)): None, ("a", None): None}
    events = spark.createDataFrame([(w, t, str((w, t))) for w, t in asked for _ in range(2)],
                                   "who string, time timestamp, name string")
    found = value_in_force(events, moves, ["who"], "time", ["since", "seq"], "place", "place")
    rows = [(r.name, r.place) for r in found.collect()]
    assert len(rows) == 2 * len(asked) and dict(rows) == {str(k): v for k, v in asked.items()}


def test_forecasts_follow_the_week_and_never_look_ahead(spark):
    dice = random.Random(5)
    last = dt.date(2024, 12, 29)
    week = [0, 3, 3, 4, 0, 9, 20]
    rows = []
    for back in range(392):
        day = last - dt.timedelta(days=back)
        noise = dice.choice([0, 0, 0, 1, 2, 9])
        rows += [("weekly", day, week[day.weekday()]), ("noisy", day, noise)]
    rows += [("new", last, 5), ("once", last - dt.timedelta(days=100), 0)]

    def run(rows):
        sales = spark.createDataFrame(rows, "product_id string, day date, units long").selectExpr(
            "product_id", "cast(day as timestamp) AS order_timestamp", "units")
        return demand_forecast(sales, last).collect()

    found = run(rows)
    assert len(found) == 3 * 28 and {r.product_id for r in found} == {"weekly", "noisy", "once"}
    for r in found:
        if r.product_id == "weekly":
            assert r.actual_units == week[r.forecast_date.weekday()]
            assert r.forecast_units == pytest.approx(r.actual_units, rel=0.1, abs=0.1)
    noisy = [r for r in found if r.product_id == "noisy"]
    before = [u for p, d, u in rows if p == "noisy" and d <= last - dt.timedelta(days=28)]
    mean = sum(before) / 364
    assert sum((r.forecast_units - r.actual_units) ** 2 for r in noisy) <= 1.1 * sum(
        (mean - r.actual_units) ** 2 for r in noisy) + 0.28
    changed = run([(p, d, u + 50 if d > last - dt.timedelta(days=28) else u) for p, d, u in rows])
    assert {(r.product_id, r.forecast_date): r.forecast_units for r in changed} == {
        (r.product_id, r.forecast_date): r.forecast_units for r in found}


def test_only_newer_valid_versions_repair_a_reject(spark):
    rows = [sale("1", 1, 1), sale("1", 2, 2, "N/A"), sale(" 1", 3, 3, "-1", None), sale("1", 4, 4),
            sale("1", 5, 5), sale("2", 1, 6), sale("2", 2, 7, "N/A"), sale("2", 2, 7, "N/A"),
            sale("3", 1, 8), sale(None, 1, 9)]
    found = quality.reject_repairs({"sales": bronze(spark, *rows)}).selectExpr(
        "record_id", "record_store_id", "rejected_rows", "last_reasons",
        *[f"timestampdiff(hour, timestamp'2024-01-01', {c})" for c in (
            "first_rejected_at", "last_rejected_at", "repaired_at")]).collect()
    assert sorted(map(tuple, found)) == [
        ("1", None, 2, ["customer_id", "order_amount"], 2, 3, 4),
        ("2", None, 1, ["order_amount"], 2, 2, None)]


def shoppers(spark, *rows):
    return spark.createDataFrame([(c, dt.datetime(2023, 1, 1) + dt.timedelta(days=d)) for c, d in rows],
                                 "customer_id string, order_timestamp timestamp")


def test_weekly_buyers_are_told_from_those_who_stopped(spark):
    rows = [(f"{'on' if i % 2 else 'off'}{i}", day + i % 7) for i in range(220)
            for day in range(0, 720 if i % 2 else 700 - 182, 7)]
    found = repurchase_propensity(shoppers(spark, *rows, ("9000001", 719), ("new", 719))).collect()
    assert len(found) == 220
    assert all(r.bought == r.customer_id.startswith("on") for r in found)
    assert all(abs(r.buy_probability - r.bought) < 0.2 for r in found)


def test_buying_at_random_is_predicted_by_the_common_share(spark):
    dice = random.Random(4)
    rows = [(f"c{i}", dice.randrange(700)) for i in range(150) for _ in range(9)] + [("c0", 699)]
    found = repurchase_propensity(shoppers(spark, *rows)).collect()
    before = {c for c, day in rows if 644 <= day < 672}
    share = len(before) / len(found)
    error = sum((r.buy_probability - r.bought) ** 2 - (share - r.bought) ** 2 for r in found)
    assert error / len(found) <= 0.01
    # What happens in the window changes no probability.
    other = repurchase_propensity(shoppers(spark, *[r for r in rows if r[1] < 672], ("c7", 699)))
    assert {tuple(r)[:2] for r in other.collect()} == {tuple(r)[:2] for r in found}
    assert repurchase_propensity(shoppers(spark)).count() == 0


def test_stored_totals_follow_corrections_and_restarts(spark, lake_root, monkeypatch):
    lake = Lakehouse(spark, lake_root)
    loads = [[sale("1", 1, 1, "5"), sale("2", 1, 2, "7"), sale("3", 1, 3, "1")],
             [sale("1", 2, 4, "6"), sale("2", 2, 5, "N/A"), sale("4", 2, 6, "2")],
             [sale("1", 3, 7, "4"), sale("3", 3, 8, "9")]]
    landed = []
    for rows in loads:
        landed += rows
        load = SilverLoad(lake, SALES, bronze(spark, *landed), derive=totals.follow_sales)
        with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
            broken.setattr(SilverLoad, "commit_mark", lambda self: 1 / 0)
            load.run()
        SilverLoad(lake, SALES, bronze(spark, *landed), derive=totals.follow_sales).run()
        silver = Lakehouse(spark, lake_root).read_table("silver_sales")
        rebuilt = totals.updated_totals(None, None, silver)
        stored = lake.read_table(totals.TOTALS_TABLE)
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rebuilt.collect()))
    assert {r.order_id: r.order_amount for r in silver.collect()} == {
        "1": 4.0, "2": 7.0, "3": 9.0, "4": 2.0}


def test_running_dashboards_equal_the_reports_over_stored_sales(spark, lake_root):
    lake = Lakehouse(spark, lake_root)
    ts = Q.tables(spark, tables_dir("sf0.001"))
    SilverLoad(lake, SALES, ts.read("bronze_sales"), derive=totals.follow_sales).run()
    people, _, shops = Q._dims(ts)
    got = totals.current_dashboards(lake.read_table(totals.TOTALS_TABLE), people, shops)
    want = reports.dashboards(lake.read_table("silver_sales"), people, shops)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert Q.running_dashboards(spark, tables_dir("sf0.001")).count() > 20


def test_a_merge_writes_only_its_rows_and_counts_once_it_is_complete(spark, lake_root, monkeypatch):
    def table(*rows):
        return spark.createDataFrame(rows, "k string, v int")

    def content():
        return dict(map(tuple, Lakehouse(spark, lake_root).read_table("t").collect()))

    lake = Lakehouse(spark, lake_root)
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    lake.merge_table("t", table(("a", 1), ("b", 1), (None, 1)), ["k"])
    first = lake.table_parts("t")
    lake.merge_table("t", table(("a", 2), ("c", 2)), ["k"])
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(store.AppendLog, "append_rows", lambda *args: 1 / 0)
        lake.merge_table("t", table(("a", 9)), ["k"])
    assert content() == {"a": 2, "b": 1, "c": 2, None: 1}
    lake.merge_table("t", table(("a", 3)), ["k"])
    parts = lake.table_parts("t")
    assert parts[:1] == first and [spark.read.parquet(p).count() for p, _ in parts] == [3, 2, 1]
    assert content() == {"a": 3, "b": 1, "c": 2, None: 1}
    lake.merge_table("t", table(("b", 4)), ["k"])
    lake.merge_table("t", table(("d", 5)), ["k"])
    assert len(lake.table_parts("t")) == 1
    assert content() == {"a": 3, "b": 4, "c": 2, "d": 5, None: 1}


def test_versions_are_added_without_reading_the_table(spark, lake_root, monkeypatch):
    def table(*rows):
        return spark.createDataFrame(rows, "k string, v int, at int")

    def content():
        return {r.k: r.v for r in Lakehouse(spark, lake_root).read_table("t").collect()}

    lake = Lakehouse(spark, lake_root)
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    with monkeypatch.context() as unread:
        unread.setattr(Lakehouse, "read_table", lambda *args: 1 / 0)
        for rows in ([("a", 1, 5), ("b", 1, 1)], [("a", 2, 4), ("b", 2, 2)], [("c", 3, 1)]):
            lake.add_versions("t", table(*rows), ["k"], ["at"])
    assert content() == {"a": 1, "b": 2, "c": 3}
    lake.add_versions("t", table(("c", 4, 0)), ["k"], ["at"])
    assert len(lake.table_parts("t")) == 1 and content() == {"a": 1, "b": 2, "c": 3}
    lake.add_versions("t", table(("c", 5, 2)), ["k"], ["at"])
    lake.merge_table("t", table(("a", 6, 0)), ["k"])
    assert content() == {"a": 6, "b": 2, "c": 5}


def test_companion_pairs_are_grouped_by_numbers_not_ids(spark):
    fact = spark.createDataFrame([("1", "p"), ("1", "q"), ("2", "q")], "customer_id string, product_id string")
    found = companion_products(fact)
    assert "keys=[a#" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("p", 1, "q", 1, 1.0), ("q", 1, "p", 1, 0.5)]
