"""Report filters: unset filters keep everything, set ones drop nulls, bounds are inclusive."""

from __future__ import annotations

import datetime as dt

from rankscope import schemas
from rankscope.operators.filters import brand_filter, city_filter, date_filter

# Made-up stored rows around a day boundary, with null fields.
ROWS = [
    ("a", "Kalvaro", 1, 1, dt.datetime(2026, 4, 10, 0, 0, 0), "q", "X"),
    ("b", "KALVARO", 2, 1, dt.datetime(2026, 4, 10, 23, 59, 59, 999999), "q", "Y"),
    ("c", "Kalvaro", 3, 1, dt.datetime(2026, 4, 11, 0, 0, 0), "q", None),
    ("d", None, 4, 1, None, "q", "X "),
]


def names(df):
    return sorted(r["name"] for r in df.collect())


def test_unset_filters_keep_every_row(spark):
    df = spark.createDataFrame(ROWS, schemas.POSITIONS)
    assert names(city_filter(date_filter(df))) == ["a", "b", "c", "d"]


def test_day_range_is_inclusive_and_drops_null_stamps(spark):
    df = spark.createDataFrame(ROWS, schemas.POSITIONS)
    assert names(date_filter(df, "2026-04-10", "2026-04-10")) == ["a", "b"]
    assert names(date_filter(df, from_day="2026-04-11")) == ["c"]
    assert names(date_filter(df, to_day=dt.date(2026, 4, 10))) == ["a", "b"]


def test_city_and_brand_match_exactly(spark):
    df = spark.createDataFrame(ROWS, schemas.POSITIONS)
    assert names(city_filter(df, ["X"])) == ["a"]
    assert names(city_filter(df, ["X "])) == ["d"]
    assert names(city_filter(df, [])) == []
    assert names(brand_filter(df, "Kalvaro")) == ["a", "c"]
