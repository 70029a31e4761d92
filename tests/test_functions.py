"""Column expressions on odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.functions import month_end, parse_account_list, parse_feed_timestamp, utc_month
from ledgerline.functions.timestamps import format_cursor, month_range, text_window
from ledgerline.operators.intervals import time_slices

UTC = dt.timezone.utc


@pytest.mark.parametrize("text, expected", [
    ("['A', 'B']", ["A", "B"]), ('["A"]', ["A"]), ("[]", []), ("NL12ABCD34567890", ["NL12ABCD34567890"]),
    ("('A','B')", ["A", "B"]), ("['A',]", ["A"]), (None, []), ("  ['A' , 'B']  ", ["A", "B"]),
    ("  NL01  ", ["NL01"]), ("('A',)", ["A"]), ("", []),
])
def test_parse_account_list(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_account_list("t").alias("a")).first()["a"] == expected


@pytest.mark.parametrize("text, expected", [
    ("2023-04-05T10:00:00.123456Z", dt.datetime(2023, 4, 5, 10, 0, 0, 123456)),
    ("2023-04-05T10:00:00Z", dt.datetime(2023, 4, 5, 10)),
    ("2021-02-01T00:30:00+02:00", dt.datetime(2021, 1, 31, 22, 30)),
    ("2023-04-05T10:00:00.1Z", dt.datetime(2023, 4, 5, 10, 0, 0, 100000)),
    ("2023-13-45T99:00:00Z", None), ("N/A", None), ("", None), (None, None),
    ("2023-04-05T10:00:00", None), ("2023-02-30T10:00:00Z", None), ("2023-04-05 10:00:00Z", None),
    ("2023-04-05T10:00:00.1234567Z", None),
])
def test_parse_feed_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_feed_timestamp("t").cast("timestamp_ntz").alias("ts")).first()["ts"]
    assert got == expected


def test_utc_month_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-02-01T00:30:00+02:00",), ("2021-01-31T23:59:59.999999Z",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        months = [r["m"] for r in df.select(utc_month(parse_feed_timestamp("t")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months == [dt.date(2021, 1, 1), dt.date(2021, 1, 1)]


@pytest.mark.parametrize("day, expected", [
    (dt.date(2021, 4, 3), dt.datetime(2021, 4, 30, 23, 59, 59, 999999)),
    (dt.date(2024, 2, 1), dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    (dt.date(2022, 12, 31), dt.datetime(2022, 12, 31, 23, 59, 59, 999999)),
])
def test_month_end(spark, day, expected):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(month_end("d").cast("timestamp_ntz").alias("e")).first()["e"] == expected


def test_format_cursor(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 5, 10, tzinfo=UTC),)], "ts timestamp")
    assert df.select(format_cursor("ts").alias("c")).first()["c"] == "2021-01-05T10:00:00.000000Z"


def test_text_window_is_superset():
    start, end = dt.datetime(2023, 3, 1, tzinfo=UTC), dt.datetime(2023, 3, 31, 23, 59, 59, 999999, tzinfo=UTC)
    lo, hi = text_window(start, end)
    assert lo <= "2023-02-28T23:00:00-05:00" and "2023-04-01T01:00:00+02:00" < hi


def test_slices_cover_range_once():
    start, end = dt.datetime(2023, 3, 1, tzinfo=UTC), dt.datetime(2023, 3, 31, 23, 59, 59, 999999, tzinfo=UTC)
    parts = time_slices(start, end, 7)
    assert parts[0][0] == start and parts[-1][1] == end
    for (_, a_end), (b_start, _) in zip(parts, parts[1:]):
        assert b_start - a_end == dt.timedelta(microseconds=1)
    assert len(month_range("2021-11", "2022-02")) == 4


@pytest.mark.parametrize("text, accounts", [
    ("['A',\t'B']", ["A", "B"]),
    ("['A',\n 'B' ]\n", ["A", "B"]),
    ("\tA\n", ["A"]),
])
def test_white_space_in_account_lists(spark, text, accounts):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_account_list("t").alias("a")).first()["a"] == accounts


def test_time_followed_by_a_line_break_is_unusable(spark):
    df = spark.createDataFrame([("2021-02-01T00:30:00Z\n",)], "t string")
    assert df.select(parse_feed_timestamp("t").alias("t")).first()["t"] is None
