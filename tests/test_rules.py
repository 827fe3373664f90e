"""Validation rules and routing."""

from pyspark.sql import functions as F

from lakeshore.functions import rules as r


def test_email_pattern(spark):
    df = spark.createDataFrame([(v,) for v in ["a+b@x.io", "a@localhost", "a b@x.io", "a@@x.io",
                                               "a.x.io", None]], "e string")
    got = [row[0] for row in df.select(F.col("e").rlike(r.EMAIL_PATTERN)).collect()]
    assert got == [True, True, False, False, False, None]


def test_reasons_in_rule_order_and_null_fails(spark):
    df = spark.createDataFrame([(None, -1.0), ("a", None), ("a", 2.0)], "k string, amount double")
    rules = [r.require_not_null("k"), r.require_positive("amount")]
    got = [row[0] for row in df.select(r.reasons(rules)).collect()]
    assert got == [["k", "amount"], ["amount"], []]


def test_split_valid_partitions_rows(spark):
    df = spark.createDataFrame([(1, 0), (2, 5), (3, None)], "id int, q int")
    valid, rejected = r.split_valid(df, [r.require_non_negative("q")])
    assert sorted(x.id for x in valid.collect()) == [1, 2]
    assert [(x.id, x.reject_reasons) for x in rejected.collect()] == [(3, ["q"])]
    assert "reject_reasons" not in valid.columns


def test_require_in_with_null_fails(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    got = [row[0] for row in df.select(r.reasons([r.require_in("f", [True, False])])).collect()]
    assert got == [[], [], ["f"]]
