"""Lenient readers of raw text: what survives and what becomes NULL."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.parse import calendar_date, decimal_number, whole_number
from reviewlens.functions.rounding import mean_half_up, mean_of_doubles_half_up


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, expected",
    [(" 4 ", 4), ("4", 4), ("+4", 4), ("-1", -1), ("0", 0), ("007", 7), ("5.0", None), ("x", None),
     ("3000000000", None), ("2147483647", 2147483647), ("", None), (None, None), ("1,234", None), ("4\n", 4)],
)
def test_whole_number(spark, text, expected):
    assert _one(spark, whole_number, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1.0", 1.0), ("0.0", 0.0), ("1", 1.0), ("18.99", 18.99), (" 24.0 ", 24.0), (".5", 0.5), ("true", None),
     ("$18", None), ("N/A", None), ("NaN", None), ("Infinity", None), ("1e3", None), (None, None)],
)
def test_decimal_number(spark, text, expected):
    assert _one(spark, decimal_number, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-02-01", datetime.date(2023, 2, 1)),
        ("2023-02-01 10:00:00", datetime.date(2023, 2, 1)),
        ("2023-02-01T10:00:00", datetime.date(2023, 2, 1)),
        ("2023-02", datetime.date(2023, 2, 1)),
        ("2023 spring", None),
        ("2023-02-01 unknown", None),
        ("2023-02-01 25:00:00", None),
        ("2023", datetime.date(2023, 1, 1)),
        ("2021-02-30", None),
        ("02/01/2023", None),
        ("2023-2-1", None),
        ("2023-02-01x", None),
        ("", None),
        (None, None),
    ],
)
def test_calendar_date(spark, text, expected):
    assert _one(spark, calendar_date, text) == expected


@pytest.mark.parametrize(
    "total, n, digits, expected",
    [(323, 80, 3, 4.038), (1, 32, 4, 0.0313), (17, 5, 3, 3.4), (-5, 2, 0, -3.0), (2, 3, 3, 0.667), (0, 0, 3, None)],
)
def test_exact_mean(spark, total, n, digits, expected):
    df = spark.createDataFrame([(total, n)], "t long, n long")
    assert df.select(mean_half_up(F.col("t"), F.col("n"), digits)).first()[0] == expected


def test_mean_of_flags(spark):
    df = spark.createDataFrame([(1.0, 16), (3.0, 7), (0.5, 1), (None, 0)], "t double, n long")
    got = [r[0] for r in df.select(mean_of_doubles_half_up(F.col("t"), F.col("n"), 3)).collect()]
    assert got == [0.063, 0.429, 0.5, None]
