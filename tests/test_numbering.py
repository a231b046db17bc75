"""Numbers in place of texts: no two keys share one, and reports sort and shuffle numbers only."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import rows

from rankscope import schemas
from rankscope.plans import dashboard


def plan_lines(df, word):
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if word in line]


def test_products_of_a_view_are_summed_by_number(spark):
    sums = dashboard.daily_sums(spark.createDataFrame([], schemas.POSITIONS))
    shown = spark.createDataFrame([], "opened_at timestamp_ntz, chosen array<string>, day date")
    found = plan_lines(dashboard.view_products(sums, shown), "Window [")
    assert found and not any("product" in line or "query" in line for line in found)
