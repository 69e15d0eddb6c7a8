"""Column expressions: parsing, day arithmetic, zips, clamping, rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions import clip, days_between, pad_zip, parse_timestamp, round_half_even


def test_parse_timestamp_accepts_two_layouts_only(spark):
    # deliberately corrupted timestamp text, made up for the test
    values = [
        ("2019-01-04 10:00:00", dt.datetime(2019, 1, 4, 10, 0)),
        ("2019-10-13", dt.datetime(2019, 10, 13)),
        ("2019-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2019 10:00", None),
        ("", None),
        ("NaT", None),
        ("unknown", None),
        (" 2019-01-04 10:00:00", None),
        ("2019-01-04T10:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [e for _, e in values]


def test_days_between_ignores_daylight_saving(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-15 00:30:00", "2017-10-17 00:30:00")], "a string, b string")
        got = df.select(days_between(parse_timestamp("b"), parse_timestamp("a"))).first()[0]
        assert got == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_days_between_fractional_and_negative(spark):
    df = spark.createDataFrame([("2020-01-01 12:00:00", "2020-01-01 00:00:00")], "a string, b string")
    assert df.select(days_between(parse_timestamp("b"), parse_timestamp("a"))).first()[0] == -0.5


def test_pad_zip(spark):
    df = spark.createDataFrame([("5617",), ("05617",), ("123456",), (None,)], "z string")
    assert [r[0] for r in df.select(pad_zip("z")).collect()] == ["05617", "05617", "123456", None]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (5.0,)], "x double")
    assert [r[0] for r in df.select(clip("x", lower=F.lit(0.0))).collect()] == [0.0, None, 5.0]


def test_round_half_even_on_binary_values(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()] == [0.0, 2.0, 2.0]
    df2 = spark.createDataFrame([(0.545,), (0.575,)], "x double")
    assert [r[0] for r in df2.select(round_half_even("x", 2)).collect()] == pytest.approx([0.55, 0.57])
