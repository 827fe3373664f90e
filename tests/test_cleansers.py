"""Cleansers on literal raw values, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import cleansers as cl


def apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_text(spark):
    assert apply(spark, cl.title_text, ["  aNNa  LEE ", "mary-jane o'NEIL", None]) == [
        "Anna  Lee", "Mary-jane O'neil", None]


def test_title_without_digits(spark):
    assert apply(spark, cl.title_without_digits, ["t0ronto 12", "123"]) == ["Tronto", ""]


def test_trim_keeps_tabs(spark):
    assert apply(spark, cl.trim_text, ["  7 ", "\t7 "]) == ["7", "\t7"]


def test_lower_text(spark):
    assert apply(spark, cl.lower_text, [" Online ", "ONLINE", "a\tB "]) == ["online", "online", "a\tb"]


def test_standardize_code(spark):
    assert apply(spark, cl.standardize_code, [" ontario ", "bc", "Quebec", "??", "", None]) == [
        "ON", "BC", "QUEBEC", None, "", None]


def test_to_date_any(spark):
    got = apply(spark, cl.to_date_any, [" 2024-01-05 ", "2024/01/05", "2024-1-5", "2024-02-30",
                                        "05-01-2024", "2024-01-05 10:00:00", "unknown"])
    d = dt.date(2024, 1, 5)
    assert got == [d, d, None, None, None, None, None]


def test_flag_from_tokens(spark):
    got = apply(spark, cl.flag_from_tokens, ["1", "true", "Y", "y", "0", "false", "N", "n",
                                             "TRUE", "yes", " Y", "1.0", "maybe", None])
    assert got == [True] * 4 + [False] * 4 + [None] * 6


def test_flag_from_number(spark):
    got = apply(spark, cl.flag_from_number, ["1", "1.0", "1.00", " 1", "0", "0.0", "2", "Y",
                                             "true", None])
    assert got == [True, True, True, True, False, False, None, None, None, None]


def test_amount_from_text(spark):
    got = apply(spark, cl.amount_from_text, ["1,234.50", "-5", "1e3", "12,5", "N/A", "$5",
                                             "NaN", "Infinity", "-Infinity", "", None, "45d", "0x1p3"])
    assert got == [1234.5, -5.0, 1000.0, 125.0, None, None, None, None, None, None, None, 45.0, 8.0]


def test_price_from_text(spark):
    got = apply(spark, cl.price_from_text, ["CAD 12.50", "12.5", "0", "CAD12", "cad 12", " 12",
                                            "-3", "1,200", "1.2.3", ".", "free", "CAD CAD 4"])
    assert got == [12.5, 12.5, 0.0, None, None, None, None, None, None, None, None, 4.0]


def test_int_or_null(spark):
    got = apply(spark, cl.int_or_null, [" 12 ", "-5", "12.0", "1e3", "2147483648", "unknown"])
    assert got == [12, -5, None, None, None, None]


def test_epoch_or_timestamp(spark):
    got = apply(spark, cl.epoch_or_timestamp, [
        "1700000000000", "2024-01-05", "2024-01-05T10:00:00+02:00", "20240105", "2024/01/05",
        "1700000000000.0", "9223372036854775807", " 2024-01-05 10:00:00 ", "tbd", None])
    assert got[0] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got[1] == dt.datetime(2024, 1, 5)
    assert got[2] == dt.datetime(2024, 1, 5, 8, 0)
    assert got[3] == dt.datetime(1970, 1, 1, 5, 37, 20, 105000)
    assert got[4:7] == [None, None, None]
    assert got[7] == dt.datetime(2024, 1, 5, 10, 0)
    assert got[8:] == [None, None]


def test_epoch_or_date(spark):
    got = apply(spark, cl.epoch_or_date, ["1700000000000", "2024-01-05", "2024-01-05 10:00:00",
                                          "05/01/2024", " 2024-01-05 ", "n/a", None])
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20), dt.datetime(2024, 1, 5), None, None,
                   dt.datetime(2024, 1, 5), None, None]


@pytest.mark.parametrize("fn", [cl.trim_text, cl.lower_text, cl.title_text, cl.standardize_code])
def test_text_cleansers_are_idempotent(spark, fn):
    values = ["  aNNa  LEE ", " ontario ", "\tX ", "É é", None]
    once = apply(spark, fn, values)
    assert apply(spark, fn, once) == once


def test_money_rounds_half_up(spark):
    got = apply(spark, cl.money, [1.005, 2.675, 12.345, -1.005], "double")
    assert [str(v) for v in got] == ["1.01", "2.68", "12.35", "-1.01"]
