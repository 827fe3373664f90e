"""Incremental, merge and ranking operators on small made-up tables."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators.incremental import (
    VERSIONS, keep_latest, next_watermark, since_watermark)
from lakeshore.operators.merge import upsert, upsert_columns, upsert_if_newer
from lakeshore.operators.ranking import count_below

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def _sort_key(t):
    return tuple((x is None, "" if x is None else str(x)) for x in t)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_sort_key)


def test_since_watermark_is_strict(spark):
    df = spark.createDataFrame([(1, ts(0)), (2, ts(1)), (3, ts(2))], "id int, ingestion_time timestamp")
    assert [r.id for r in since_watermark(df, ts(1)).collect()] == [3]
    assert len(since_watermark(df, None).collect()) == 3


def test_watermark_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, ts(0))], "id int, ingestion_time timestamp").write.parquet(path)
    plan = since_watermark(spark.read.parquet(path), ts(0))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingestion_time), GreaterThan(ingestion_time" in plan


def test_keep_latest_orders_and_keeps_null_keys(spark):
    df = spark.createDataFrame([
        ("a", ts(1), 1, "old"), ("a", ts(2), 2, "new"), ("a", ts(2), 1, "tie-lower-seq"),
        ("b", ts(1), 5, "only"), (None, ts(1), 7, "n1"), (None, ts(1), 7, "n1"),
        (None, ts(3), 8, "n2"),
    ], "k string, ingestion_time timestamp, ingest_seq long, v string")
    latest = keep_latest(df, ["k"], keep_null_keys=True, count_versions=True)
    assert rows(latest, "k", "v", VERSIONS) == sorted([
        ("a", "new", 3), ("b", "only", 1), (None, "n1", 1), (None, "n1", 1), (None, "n2", 1)],
        key=_sort_key)
    assert rows(keep_latest(df, ["k"]), "k", "v") == [("a", "new"), ("b", "only")]


def test_keep_latest_shuffles_keys_once(spark):
    df = spark.range(1).selectExpr("string(id) k", "now() ingestion_time", "id ingest_seq", "string(id) v")
    plan = keep_latest(df, ["k"])._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Aggregate":
        plan = plan.children().head()
    latest = plan.schema().apply("_latest").dataType()
    assert list(latest.fieldNames()) == ["ingestion_time", "ingest_seq", "v"]


def test_next_watermark_never_moves_back(spark):
    df = spark.createDataFrame([(ts(1),)], "ingestion_time timestamp")
    empty = df.where("false")
    assert df.agg(next_watermark(df, ts(5))).collect()[0][0] == ts(5).replace(tzinfo=None)
    assert empty.agg(next_watermark(empty, ts(5))).collect()[0][0] == ts(5).replace(tzinfo=None)
    assert df.agg(next_watermark(df, ts(0))).collect()[0][0] == ts(1).replace(tzinfo=None)


def test_upsert_replaces_whole_rows_and_null_keys_never_match(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k int, v string")
    out = upsert(target, source, ["k"])
    key = lambda t: (t[0] is None, t[0] or 0, t[1] or "")
    assert sorted(map(tuple, out.collect()), key=key) == sorted(
        [(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")], key=key)
    again = upsert(out, source.where("k is not null"), ["k"])
    assert sorted(map(tuple, again.collect()), key=key) == sorted(map(tuple, out.collect()), key=key)


def test_upsert_columns_update_to_null_wins(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(1, None, "z"), (3, "c", None)], "k int, v string, w string")
    out = upsert_columns(target, source, ["k"], ["k", "v"])
    assert out.columns == ["k", "v"]
    assert sorted(map(tuple, out.collect())) == [(1, None), (2, "b"), (3, "c")]


def test_upsert_if_newer_is_order_independent(spark):
    versions = [("a", ts(1), 1, "v1"), ("a", ts(3), 2, "v3"), ("a", ts(2), 3, "v2"),
                ("b", ts(1), 4, "b1")]
    schema = "k string, ingestion_time timestamp, ingest_seq long, v string"
    results = set()
    for order in itertools.islice(itertools.permutations(versions), 0, 24, 5):
        table = keep_latest(spark.createDataFrame([order[0]], schema), ["k"])
        for v in order[1:]:
            table = upsert_if_newer(table, spark.createDataFrame([v], schema), ["k"])
        results.add(tuple(sorted((r.k, r.v) for r in table.collect())))
        if len(results) > 1:
            break
    assert results == {(("a", "v3"), ("b", "b1"))}


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) for _ in range(300)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x int")
    for descending in (False, True):
        got = {r.id: r.lower for r in count_below(df, "x", "lower", descending, ranges=4).collect()}
        for i, v in enumerate(values):
            if v is None:
                assert got[i] is None
            else:
                want = sum(1 for w in values if w is not None and (w > v if descending else w < v))
                assert got[i] == want


def test_previous_value_matches_a_plain_lag(spark):
    from pyspark.sql import Window
    from lakeshore.operators.sequence import previous_value
    rnd = random.Random(11)
    data = []
    for k in ("hot", "a", "b"):
        for i in range(200 if k == "hot" else 15):
            data.append((k, ts(rnd.randint(0, 24 * 6)), i, rnd.choice([1.0, 2.0, 3.0])))
    df = spark.createDataFrame(data, "k string, t timestamp, seq int, v double")
    got = previous_value(df.withColumn("day", F.to_date("t")), ["k"], ["t", "seq"], "v",
                         "day", "prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "seq")))
    assert rows(got, "k", "t", "seq", "prev") == rows(want, "k", "t", "seq", "prev")


def test_next_event_after_matches_brute_force(spark):
    from lakeshore.operators.sequence import next_event_after
    rnd = random.Random(5)
    events = [(rnd.choice("xy"), ts(rnd.randint(0, 24 * 5))) for _ in range(60)]
    marks = [(f"m{i}", rnd.choice("xyz"), ts(rnd.randint(0, 24 * 6))) for i in range(40)]
    e = spark.createDataFrame(events, "k string, t timestamp")
    m = spark.createDataFrame(marks, "id string, k string, t timestamp")
    got = {r.id: r.nxt for r in next_event_after(m, e, ["k"], "t", F.to_date, "nxt", "id").collect()}
    for i, k, t in marks:
        later = [et for ek, et in events if ek == k and et > t]
        want = min(later).replace(tzinfo=None) if later else None
        assert got[i] == want, (i, k, t)


def test_rejected_by_difference_is_distinct_and_null_safe(spark):
    from lakeshore.operators.setops import rejected_by_difference
    rows = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "k int, v string")
    valid = spark.createDataFrame([(2, "b"), (None, None)], "k int, v string")
    out = sorted(map(tuple, rejected_by_difference(rows, valid).collect()))
    assert out == [(1, None), (3, "c")]
    assert rejected_by_difference(rows, rows).count() == 0


def test_read_control_filters_a_parquet_history(spark, tmp_path):
    from lakeshore.sources.tables import read_control
    path = str(tmp_path / "control")
    spark.createDataFrame([("sales", "p1"), ("stores", "p2"), ("sales", "p3")],
                          "source_name string, pipeline_name string").write.parquet(path)
    got = sorted(r.pipeline_name for r in read_control(spark, path, source_name="sales").collect())
    assert got == ["p1", "p3"]


def test_scan_tasks_stay_small_unless_the_session_wants_them_smaller(spark):
    before = spark.conf.get(session.SCAN_SETTING)
    try:
        for given, kept in (("128MB", str(32 << 20)), ("134217728b", str(32 << 20)), ("1g", str(32 << 20)),
                            ("16m", "16m"), ("4096", "4096")):
            spark.conf.set(session.SCAN_SETTING, given)
            session.prepare(spark)
            assert session.size_in_bytes(spark.conf.get(session.SCAN_SETTING)) == session.size_in_bytes(kept)
    finally:
        spark.conf.set(session.SCAN_SETTING, before)
