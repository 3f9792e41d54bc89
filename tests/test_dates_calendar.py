"""Date headers, offsets, UTC conversion and time-zone regions on hand-written cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailsift.functions.dates import offset_hours, parse_date_header, to_utc
from mailsift.operators import calendar

BASE = "Tue, 05 Aug 2008 16:31:02"
T = dt.datetime(2008, 8, 5, 16, 31, 2)

HEADERS = [
    (f"{BASE} -0700", T, "-0700"),
    ("5 Aug 2008 16:31 +0530", dt.datetime(2008, 8, 5, 16, 31), "+0530"),
    (f"{BASE} +0800 (CST)", T, "+0800"),
    (f"{BASE} EST", T, "-0500"),
    (f"{BASE} -0000", T, None),
    (f"{BASE} CEST", T, None),
    (f"{BASE} +1900", T, "+1900"),
    ("Tue Aug 5 16:31:02 2008", T, None),
    ("Tue, 05 Aug 68 16:31:02 GMT", dt.datetime(2068, 8, 5, 16, 31, 2), "+0000"),
    ("Tue, 05 Aug 69 16:31:02 GMT", dt.datetime(1969, 8, 5, 16, 31, 2), "+0000"),
]
REJECTED = [f"{BASE} +2500", "Tue, 31 Feb 2008 16:31:02 -0700", "2008-08-05 16:31:02", "", None, "garbage", "Tue, 05 Aug 0102 16:31:02 -0700"]


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, date string")
    out = df.select("i", parse_date_header(F.col("date")).alias("p")).orderBy("i").collect()
    return [(r["p"]["ok"], r["p"]["local_date"], r["p"]["timezone_offset"]) for r in out]


def test_headers_parse_to_local_time_and_offset(spark):
    got = _parse(spark, [h for h, _, _ in HEADERS])
    for (header, local, offset), (ok, g_local, g_offset) in zip(HEADERS, got):
        assert ok, header
        assert (g_local, g_offset) == (local, offset), header


def test_bad_headers_are_rejected(spark):
    for header, (ok, local, offset) in zip(REJECTED, _parse(spark, REJECTED)):
        assert not ok, header
        assert local is None and offset is None


def test_utc_shift_ignores_missing_and_out_of_range_offsets(spark):
    rows = [("-0700", T + dt.timedelta(hours=7)), ("+0530", T - dt.timedelta(hours=5, minutes=30)), (None, T), ("+1900", T)]
    df = spark.createDataFrame([(o, T) for o, _ in rows], "o string, t timestamp_ntz")
    got = [r[0] for r in df.select(to_utc(F.col("t"), F.col("o"))).collect()]
    assert got == [u for _, u in rows]


@pytest.mark.parametrize(
    "hours,current,legacy",
    [
        (-12.0, "Americas", "Americas"),
        (-4.0, "Europe/Africa", "Americas"),
        (-3.0, "Europe/Africa", "Europe/Africa"),
        (2.0, "Europe/Africa", "Europe/Africa"),
        (3.0, "Middle East/South Asia", "Middle East/South Asia"),
        (5.5, "Middle East/South Asia", "Middle East/South Asia"),
        (6.0, "Middle East/South Asia", "Asia-Pacific"),
        (10.0, "Asia-Pacific", "Oceania/Pacific"),
        (14.0, "Oceania/Pacific", "Oceania/Pacific"),
        (15.0, "Unknown", "Unknown"),
        (None, "Unknown", "Unknown"),
    ],
)
def test_timezone_regions(spark, hours, current, legacy):
    df = spark.createDataFrame([(hours,)], "h double")
    row = df.select(
        calendar.timezone_region(F.col("h")).alias("c"), calendar.timezone_region(F.col("h"), "legacy").alias("l")
    ).first()
    assert (row["c"], row["l"]) == (current, legacy)


def test_offset_hours(spark):
    df = spark.createDataFrame([("+0530",), ("-0745",), ("bad",), (None,)], "o string")
    assert [r[0] for r in df.select(offset_hours(F.col("o"))).collect()] == [5.5, -7.75, None, None]


@pytest.mark.parametrize("hour,night", [(4, 1), (5, 1), (6, 1), (7, 0), (21, 0), (22, 1)])
def test_default_night_is_22_to_6_inclusive(spark, hour, night):
    df = spark.createDataFrame([(hour,)], "h int")
    assert df.select(calendar.is_night(F.col("h"))).first()[0] == night
