"""Date arithmetic, value parsing and pattern translation."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lapsekit.functions import days_between, parse_number, parse_wall_time, strftime_to_spark


def test_days_between_counts_whole_24_hour_periods(spark):
    rows = [
        (datetime(2024, 1, 6, 23), datetime(2024, 1, 7, 1), 0),
        (datetime(2024, 1, 6, 23), datetime(2024, 1, 8, 1), 1),
        (datetime(2024, 1, 1), datetime(2024, 12, 31), 365),
        (datetime(2024, 1, 2), datetime(2024, 1, 1), -1),
        (datetime(2024, 1, 2, 12), datetime(2024, 1, 1), -2),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
    got = df.select(days_between(F.col("a"), F.col("b")).alias("d"), "want").collect()
    assert [r["d"] for r in got] == [r["want"] for r in got]


@pytest.mark.parametrize(
    "fmt,pattern",
    [
        ("%Y-%m-%d", "yyyy-MM-dd"),
        ("%d.%m.%Y", "dd.MM.yyyy"),
        ("%m/%d/%Y", "MM/dd/yyyy"),
        ("%Y-%m-%dT%H:%M:%S", "yyyy-MM-dd'T'HH:mm:ss"),
        ("%Y-%m-%d %H:%M:%S", "yyyy-MM-dd HH:mm:ss"),
    ],
)
def test_strftime_translation(fmt, pattern):
    assert strftime_to_spark(fmt) == pattern


def test_unknown_directive_rejected():
    with pytest.raises(ValueError):
        strftime_to_spark("%Q")


def test_parse_number_accepts_plain_numbers_only(spark):
    cells = ["5", " 12.50 ", "-3", "+1e3", "$5", "1,200.00", "12d", "NaN", "", None]
    want = [5.0, 12.5, -3.0, 1000.0, None, None, None, None, None, None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(parse_number(F.col("c"))).collect()] == want


def test_parse_wall_time_is_strict_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [
            ("2024-03-10 02:30:00", "yyyy-MM-dd HH:mm:ss", datetime(2024, 3, 10, 2, 30)),
            ("31.02.2024", "dd.MM.yyyy", None),
            ("2024-05-13T17:12:15.000000", "yyyy-MM-dd'T'HH:mm:ss", None),
            ("not-a-date", "yyyy-MM-dd", None),
        ]
        df = spark.createDataFrame(rows, "c string, p string, want timestamp_ntz")
        got = df.select(parse_wall_time(F.col("c"), F.col("p")).alias("t"), "want").collect()
        assert [r["t"] for r in got] == [r["want"] for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
