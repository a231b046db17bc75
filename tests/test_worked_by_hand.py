"""Page filters, totals and brand reports on small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import one_column, raw_pages, rows, sorted_rows
from rankscope import schemas
from rankscope.operators import aggregates, pages
from rankscope.plans import folder_jobs

DAY = dt.datetime(2025, 5, 1, 9, 59, 59)
NEXT = dt.datetime(2025, 5, 2, 10, 0, 0)


@pytest.fixture(scope="module")
def stored(spark):
    found = [
        ("a", "B", 1, 100, DAY, "q", "X"),
        ("a", "B", 1, 100, DAY, "q", "X"),  # the same row twice counts twice
        ("b", "B", 60, -1, DAY, "q", "Y"),
        ("c", "C", 10, None, DAY, "r", None),
        ("c", "C", None, 40, NEXT, None, "Y"),
        ("d", None, 201, 7, None, "r", "Y"),
    ]
    return spark.createDataFrame(found, schemas.POSITIONS)


def test_only_status_200_and_any_page_number_is_ok(spark):
    landed = [{"city": "X", "query": "q", "page": page, "status": status, "body": "{}"} for page, status in [(1, 500), (2, 200), (2, 200), (7, 200), (3, None)]]
    assert sorted(r["page"] for r in pages.ok_pages(raw_pages(spark, landed)).collect()) == [2, 7]


def test_page_cap_keeps_failed_pages(spark):
    landed = [{"city": "X", "query": "q", "page": page, "status": status} for page, status in [(1, 500), (2, None), (2, None), (3, 200)]]
    assert sorted((r["page"], r["status"]) for r in pages.page_cap(raw_pages(spark, landed)).select("page", "status").fillna(0).collect()) == [(1, 500), (2, 0)]


def test_totals(stored):
    assert rows(aggregates.count_rows(stored)) == [(6,)]
    assert rows(aggregates.global_avg(stored)) == [((100 + 100 - 1 + 40 + 7) / 5, round((1 + 1 + 60 + 10 + 201) / 5, 6))]
    assert {(r["n_cities"], r["n_queries"]) for r in aggregates.attach_scalars(stored).collect()} == {(2, 2)}
    assert aggregates.attach_scalars(stored).count() == 6


def test_means_per_city_and_minima_per_hour(stored):
    by_city = [("X", 2, 100.0, 1.0), ("Y", 3, round((-1 + 40 + 7) / 3, 6), 130.5), (None, 1, None, 10.0)]
    assert rows(aggregates.grouped_avg(stored)) == sorted_rows(by_city)
    by_hour = [(DAY.replace(minute=0, second=0), -1, 1), (NEXT, 40, None), (None, 7, 201)]
    assert rows(aggregates.grouped_min(stored)) == sorted_rows(by_hour)


def test_new_rows_join_the_history_with_their_duplicates(spark, scratch):
    old = [("a", "B", 1, 2, DAY, "q", "X")] * 2
    spark.createDataFrame(old, schemas.POSITIONS).write.parquet(f"{scratch}/positions.parquet")
    body = {"products": [{"name": "z", "brand": "Other"}, {"name": "a", "brand": "B", "sizes": [{"price": {"basic": 2000}}]}]}
    landed = raw_pages(spark, [{"created_at": DAY, "city": "X", "query": "q", "page": 1, "status": 200, "body": body}])
    landed.write.parquet(f"{scratch}/raw_pages.parquet")
    one_column(spark, "brand", ["B"]).write.parquet(f"{scratch}/tracked_brands.parquet")
    assert rows(folder_jobs.combine_batches(spark, scratch)) == sorted_rows([*old, ("a", "B", 2, 2, DAY, "q", "X")])
