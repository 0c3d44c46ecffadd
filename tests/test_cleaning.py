"""Scalar typing rules on hand-made values, including the awkward ones."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlake.functions import cleaning as C


def values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_try_int(spark):
    got = values(spark, [" 12 ", "007", "2.5", "-2.5", "1e3", "", "1,000", "2147483648", "1e2147483647",
                         "n/a", None], C.try_int)
    assert got == [12, 7, 3, -3, 1000, None, None, None, None, None, None]


def test_try_bigint_is_exact(spark):
    assert values(spark, ["9007199254740993", "9223372036854775808"], C.try_bigint) == [9007199254740993, None]


def test_try_double(spark):
    got = values(spark, [".5", "inf", "1.5K", "1d", "1f", "0x1p3", "-2e3"], C.try_double)
    assert got == [0.5, float("inf"), None, None, None, None, -2000.0]
    nan = values(spark, ["nan"], C.try_double)[0]
    assert nan != nan


def test_clean_text(spark):
    got = values(spark, [" a ", "   ", " b ", "\tc\t", "A  b"], C.clean_text)
    assert got == ["a", None, "b", "\tc\t", "A  b"]


def test_pad_hhmm(spark):
    assert values(spark, ["5", "930", "12345", "ab", " "], C.pad_hhmm) == ["0005", "0930", "1234", "00ab", None]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_parse_dmy(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = values(spark, ["28-APR-50 14:45:00", "01-JAN-68 00:00:00", "01-jan-69 00:00:00",
                             "1-jan-05 1:2:3", "10-MAR-24 02:30:00", "29-FEB-01 00:00:00",
                             "01-JAN-99 24:00:00", "01-JAN-99 00:00:60", "01-JAN-1999 00:00:00",
                             "01-JAN-99 00:00:00 x", "junk"], C.parse_dmy_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2050, 4, 28, 14, 45), datetime(2068, 1, 1), datetime(1969, 1, 1),
                   datetime(2005, 1, 1, 1, 2, 3), datetime(2024, 3, 10, 2, 30), None, None, None, None, None,
                   None]


def test_parse_dmy_century_from(spark):
    df = spark.createDataFrame([("28-APR-50 14:45:00", 195004), ("28-APR-50 14:45:00", None)],
                               "x string, ym int")
    got = [r[0] for r in df.select(C.parse_dmy_timestamp("x", F.col("ym"))).collect()]
    assert got == [datetime(1950, 4, 28, 14, 45), datetime(2050, 4, 28, 14, 45)]


def test_parse_mdy(spark):
    got = values(spark, ["02/20/1951 15:00:00", "2/3/1951 5:00:00", "02/30/1951 15:00:00", "02/20/1951",
                         "13/01/1999 00:00:00", "1999-02-01 00:00:00"], C.parse_mdy_timestamp)
    assert got == [datetime(1951, 2, 20, 15), datetime(1951, 2, 3, 5), None, None, None, None]


def test_damage_amount(spark):
    got = values(spark, ["25K", "2.5M", ".5K", "0", "K", "0?", "1,000", "2.5m", "1B", None], C.damage_amount)
    assert got == [Decimal("25000.0000"), Decimal("2500000.0000"), Decimal("500.0000"), Decimal("0.0000"),
                   None, None, None, None, Decimal("1000000000.0000"), None]


def test_leading_zeros_of_an_exponent_do_not_count(spark):
    rows = spark.createDataFrame([("1e0003",), ("1e1000",)], "v string").select(C.try_int("v").alias("v")).collect()
    assert [r.v for r in rows] == [1000, None]
