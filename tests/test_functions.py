"""Scalar functions: zone-free time buckets, labels, rounding, ratios, blank stripping."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankscope import functions as fn


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_hour_bucket_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day; the bucket is still 02:00.
        got = one(spark, fn.hour_bucket, dt.datetime(2025, 3, 9, 2, 30, 15, 123), "timestamp_ntz")
        assert got == dt.datetime(2025, 3, 9, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_label_and_day(spark):
    assert one(spark, fn.day_label, dt.datetime(2026, 2, 1, 10, 0), "timestamp_ntz") == "01-02-2026"
    assert one(spark, fn.day_label, None, "timestamp_ntz") is None
    assert one(spark, fn.day_of, dt.datetime(2026, 2, 1, 23, 59, 59), "timestamp_ntz") == dt.date(2026, 2, 1)


def test_to_zone(spark):
    def conv(c):
        return fn.to_zone(c, "Europe/Moscow", "UTC")

    assert one(spark, conv, dt.datetime(2026, 4, 15, 0, 0, 1, 686475), "timestamp_ntz") == dt.datetime(
        2026, 4, 14, 21, 0, 1, 686475
    )


@pytest.mark.parametrize("x, y", [(2.5, 3), (-2.5, -3), (100.5, 101), (24.5, 25), (-0.5, -1), (2.4999, 2), (0.0, 0)])
def test_round_to_int_halves_away_from_zero(spark, x, y):
    assert one(spark, fn.round_to_int, x, "double") == y


def test_round_mean_to_int_absorbs_float_error(spark):
    assert one(spark, fn.round_mean_to_int, 22.499999999999996, "double") == 23


def test_ratio_is_fractional_and_null_on_zero(spark):
    df = spark.createDataFrame([(3, 2, 5), (1, 0, 5)], "n long, a long, b long")
    got = [r[0] for r in df.select(fn.ratio("n", "a", "b", F.lit(200))).collect()]
    assert got == [3 / 2000, None]


def test_product_label_keeps_blanks_and_nulls_out(spark):
    df = spark.createDataFrame([("A", "x  "), (None, "x"), ("A", None)], "brand string, name string")
    assert [r[0] for r in df.select(fn.product_label("brand", "name")).collect()] == ["A x  ", None, None]


@pytest.mark.parametrize(
    "query, searched",
    [
        ("red dress", "reddress"),
        ("  red  dress \n", "reddress"),
        ("\tred dress ", "reddress"),
        ("red dress", "red dress"),
        ("red\tdress", "red\tdress"),
        ("　Платье Ёлка\r", "ПлатьеЁлка"),
        ("Red", "Red"),
    ],
)
def test_strip_blanks(spark, query, searched):
    assert one(spark, fn.strip_blanks, query, "string") == searched
    assert searched == query.replace("\n", "").replace(" ", "").strip()
