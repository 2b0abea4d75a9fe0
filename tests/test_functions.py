"""Scalar parsing, normalization and masking rules on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwright.functions import (
    decimal_number,
    email_flag,
    lenient_date,
    lenient_timestamp,
    lower_trim,
    mask_email,
    strict_date,
    title_trim,
    upper_trim,
    whole_number,
)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_whole_number(spark):
    values = ["7", "007", " 12 ", "\t5\t", "+3", "-0", "1.5", "1e3", "two", "", "2147483647", "2147483648", "n/a", None]
    expected = [7, 7, 12, 5, 3, 0, None, None, None, None, 2147483647, None, None, None]
    assert _apply(spark, whole_number, values) == expected


def test_whole_number_takes_only_white_space_around_digits(spark):
    # Made-up texts with control characters, which a cast alone would trim.
    assert _apply(spark, whole_number, ["\x017", "7\x00", "\x0b7\r\n", "-7", "- 7", "7."]) == [None, None, 7, -7, None, None]


def test_decimal_number(spark):
    out = _apply(spark, decimal_number, ["12.50", " -5.00 ", "1e2", ".5", "5.", "$12.50", "free", "1.5d", "0x1p3", "NaN", "Infinity", None])
    assert out[:5] == [12.5, -5.0, 100.0, 0.5, 5.0]
    assert out[5:9] == [None, None, None, None]
    assert out[9] != out[9]  # NaN
    assert out[10] == float("inf") and out[11] is None


def test_strict_date(spark):
    out = _apply(spark, strict_date, ["2024-01-05", "2024-1-5", "05/01/2024", "bad", "0000-00-00", "2024-02-30", " 2024-01-05", None])
    assert _apply(spark, strict_date, ["2024-01-05\n"]) == [None]
    assert out == [dt.date(2024, 1, 5)] + [None] * 7


def test_lenient_date(spark):
    values = ["2024-1-5", "2024-01-05 10:00:00", "2024-01-05T10:00", "2024", "2024-03", "03/07/2024", "bad", "20240-01-01", "2024-02-30", None]
    expected = [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 1), dt.date(2024, 3, 1)] + [None] * 5
    assert _apply(spark, lenient_date, values) == expected


def test_lenient_timestamp_is_utc(spark):
    df = spark.createDataFrame(
        [("2024-01-05 10:00:00",), ("2024-01-05T1:02",), ("2024-01-05",), ("05/01/2024 10:00",), ("2024-01-05 25:00",), (None,)],
        "v string",
    )
    out = [r[0] for r in df.select(lenient_timestamp(F.col("v")).cast("long")).collect()]
    assert out == [1704448800, 1704416520, 1704412800, None, None, None]


@pytest.mark.parametrize(
    "text,lower,upper,title",
    [
        ("  Loqu Ridan ", "loqu ridan", "LOQU RIDAN", "Loqu Ridan"),
        (" in-TRANSIT now ", "in-transit now", "IN-TRANSIT NOW", "In-transit Now"),
        ("Ann\t", "ann\t", "ANN\t", "Ann\t"),
        (" x ", " x ", " X ", " x "),
        ("   ", "", "", ""),
        ("ÉLAN vital", "élan vital", "ÉLAN VITAL", "Élan Vital"),
    ],
)
def test_text_normalization(spark, text, lower, upper, title):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(lower_trim(F.col("v")), upper_trim(F.col("v")), title_trim(F.col("v"))).first()
    assert tuple(row) == (lower, upper, title)


def test_email_flag(spark):
    values = ["ann@x.com", "@.com", "a@@b.net", "a@b.in", "a@b.org", "user.example.com", "a@b.co", None]
    assert _apply(spark, email_flag, values) == ["valid"] * 4 + ["invalid"] * 4


def test_mask_email(spark):
    values = ["bob@x.com", "x.com", "@.com", "a@@b.net", "é@x.in", "", None]
    assert _apply(spark, mask_email, values) == ["b***@x.com", "***", "***", "a***@@b.net", "é***@x.in", "***", None]


def test_mask_email_from_sql_matches_column_function(spark):
    from feedwright.functions.email import register_sql_functions

    register_sql_functions(spark)
    values = ["bob@x.com", "x.com", "@.com", "a@@b.net", "é@x.in", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    df.createOrReplaceTempView("mask_values")
    from_sql = [r[0] for r in spark.sql("SELECT mask_email(v) FROM mask_values ORDER BY i").collect()]
    assert from_sql == _apply(spark, mask_email, values)
    plan = spark.sql("SELECT mask_email(v) FROM mask_values")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_cast_columns_keeps_other_columns(spark):
    from feedwright.operators.cleanse import cast_columns

    df = spark.createDataFrame([("7", "1.5", "x"), ("n/a", "free", "y")], "a string, b string, c string")
    out = cast_columns(df, {"a": whole_number, "b": "double"})
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(7, 1.5, "x"), (None, None, "y")]
