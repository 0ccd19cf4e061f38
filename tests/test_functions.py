"""Column functions on edge cases: wall-clock parsing, lengths, folding, rate words."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import compact_date, fold, rate_word, review_title, text_date, wall_clock, whole_seconds

CASES = [
    ("2021-12-25T07:00:00.000+01:00", dt.datetime(2021, 12, 25, 7, 0, 0)),
    ("2021-11-30T23:00:00.900-05:00", dt.datetime(2021, 11, 30, 23, 0, 0)),
    ("2021-12-25T07:00:00Z", dt.datetime(2021, 12, 25, 7, 0, 0)),
    ("2021-12-25T07:00:00", dt.datetime(2021, 12, 25, 7, 0, 0)),
    ("2021-12-25 07:00:00", dt.datetime(2021, 12, 25, 7, 0, 0)),
    ("2021-12-25T07:00", None),
    ("2021-02-30T01:00:00", None),
    ("2021-12-25T24:00:00", None),
    ("25/12/2021 07:10", None),
    ("unknown", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_wall_clock(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(wall_clock("s")).first()[0]
    assert got == expected


def test_whole_seconds_keeps_sign(spark):
    df = spark.createDataFrame([("2021-12-25T08:00:00", "2021-12-25T07:59:30+05:00")], "a string, b string")
    assert df.select(whole_seconds(wall_clock("a"), wall_clock("b"))).first()[0] == -30


def test_dates_and_text_rules(spark):
    row = spark.createDataFrame([("2021-12-25T01:02:03Z", "20211225", "  Straße\t", 4)], "a string, d string, t string, r long").select(
        text_date("a"), compact_date("d"), compact_date(F.lit("20211332")), fold("t"), review_title("t"), rate_word("r"), rate_word(F.lit(6))
    ).first()
    assert tuple(row) == (dt.date(2021, 12, 25), dt.date(2021, 12, 25), None, "straße", "  STRASSE\t", "FOUR", None)
