"""Exact ratios, numeric text, elapsed seconds and excerpts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.functions.numeric import decimal_ratio
from billflow.functions.timing import elapsed_seconds
from billflow.sources.normalize import normalize_extract, number_from_text


def test_decimal_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.000"), 3), (Decimal("1.000"), 128), (None, 3), (Decimal("-1.000"), 128),
         (Decimal("0.001"), 2000), (Decimal("-0.001"), 2000), (Decimal("5.000"), None)],
        "t decimal(18,3), n bigint")
    got = [r[0] for r in df.select(decimal_ratio(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.666667"), Decimal("0.007813"), None, Decimal("-0.007813"),
                   Decimal("0.000001"), Decimal("-0.000001"), None]
    assert df.select(decimal_ratio(F.col("t"), F.col("n")).alias("r")).schema["r"].dataType \
        == T.DecimalType(20, 6)


def test_zero_divisor_fails_the_job(spark):
    df = spark.createDataFrame([(Decimal("1.000"), 0)], "t decimal(18,3), n bigint")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        df.select(decimal_ratio(F.col("t"), F.col("n"))).collect()
    assert df.select(decimal_ratio(F.col("t"), F.col("n"), safe=True)).first()[0] is None


def test_elapsed_seconds_cuts_each_instant_to_the_second(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(base + dt.timedelta(milliseconds=900), base + dt.timedelta(milliseconds=1100)),
         (base, None)], "s timestamp, e timestamp")
    got = [r[0] for r in df.select(elapsed_seconds(F.col("s"), F.col("e"))).collect()]
    assert got == [1.0, None]


def test_number_from_text_scale_zero_truncates(spark):
    df = spark.createDataFrame([("1.9",), ("-1.9",), ("1E+3",), ("+007",), ("12.000",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(number_from_text(F.col("v"), 0, T.IntegerType())).collect()]
    assert got == [1, -1, 1000, 7, 12, None]


def test_normalize_extract_keeps_names_order_and_text_columns(spark):
    df = spark.createDataFrame([("1.2500E+1", "x", "3")], "total string, label string, n string")
    out = normalize_extract(df, {"total": 3, "n": 0},
                            {"total": T.DecimalType(18, 3), "n": T.LongType()})
    assert out.columns == ["total", "label", "n"]
    assert tuple(out.first()) == (Decimal("12.500"), "x", 3)
