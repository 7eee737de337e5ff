"""Scalar rules: time parsing, calendar parts, station codes and coordinates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions import (
    calendar_parts,
    lower_category,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    repair_coordinate,
    scale_microdegrees,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_lenient_times(spark):
    values = ["2025-01-01 22:19:07.123", "02.01.2025 22:19", "31.02.2025 10:00", "bad", None, " 2025-03-09 02:30:00 ",
              "0000-00-00 00:00:00", "25:61", "", "09.03.2025 02:30:15", "2025-01-01 10:00:00.1234567"]
    got = [r[0] for r in one_col(spark, values).select(parse_timestamp_lenient("v")).collect()]
    assert got == [
        dt.datetime(2025, 1, 1, 22, 19, 7, 123000),
        dt.datetime(2025, 1, 2, 22, 19),
        None, None, None,
        dt.datetime(2025, 3, 9, 2, 30),
        None, None, None,
        dt.datetime(2025, 3, 9, 2, 30, 15),
        None,
    ]


def test_strict_times_fail_on_bad_text(spark):
    ok = one_col(spark, ["2025-01-01 10:00:00", None]).select(parse_timestamp_strict("v")).collect()
    assert ok[1][0] is None
    with pytest.raises(Exception, match="not a valid time"):
        one_col(spark, ["bad"]).select(parse_timestamp_strict("v")).collect()


def test_calendar_parts_iso_week_with_calendar_year(spark):
    df = one_col(spark, ["2024-12-30 08:00:00.900"]).select(parse_timestamp_lenient("v").alias("ts"))
    row = df.select(*[c.alias(n) for n, c in calendar_parts("ts").items()]).first().asDict()
    assert row == {"day": 30, "iso_week": 1, "month": 12, "year": 2024, "hour": 8, "minute": 0, "second": 0}


def test_coordinates(spark):
    df = one_col(spark, [40752149.0, -73989539.0, 4074487634.0, -7399529885.0, 40.75, None], "double")
    scaled = [r[0] for r in df.select(scale_microdegrees("v")).collect()]
    assert scaled[0] == pytest.approx(40.752149) and scaled[2] == pytest.approx(4074.487634) and scaled[5] is None
    repaired = [r[0] for r in df.select(repair_coordinate("v")).collect()]
    assert repaired[:5] == pytest.approx([40.752149, -73.989539, 40.74487634, -73.99529885, 40.75])
    assert repaired[5] is None


def test_lowercase_keeps_white_space_and_is_case_blind(spark):
    df = one_col(spark, ["Electric_Bike", " electric_bike", "MEMBER", "member ", None])
    got = [r[0] for r in df.select(lower_category("v")).collect()]
    assert got == ["electric_bike", " electric_bike", "member", "member ", None]
    upper = [r[0] for r in df.select(lower_category(F.upper("v"))).collect()]
    assert upper == got
