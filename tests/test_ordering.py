"""Distributed ordinals agree with a plain sort, across many partitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rankscope.operators.ordering import with_ordinal


def test_ordinal_matches_python_sort(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    hours = sorted({base + dt.timedelta(hours=rng.randrange(5000)) for _ in range(700)})
    values = [(h,) for h in hours] + [(None,)]
    rng.shuffle(values)
    df = spark.createDataFrame(values, "hour timestamp_ntz").repartition(13)
    out = with_ordinal(df, F.asc_nulls_last("hour")).collect()
    assert [r["ordinal"] for r in out] == list(range(1, len(values) + 1))
    assert [r["hour"] for r in out] == hours + [None]


def test_text_order_is_by_code_point(spark):
    labels = ["31-01-2025", "01-02-2025", None, "1-01-2025", "01-01-2026"]
    df = spark.createDataFrame([(x,) for x in labels], "day string")
    out = [r["day"] for r in with_ordinal(df, F.asc_nulls_last("day")).collect()]
    assert out == ["01-01-2026", "01-02-2025", "1-01-2025", "31-01-2025", None]
