"""Products, shelves, phrases and listings over small inputs with hand-worked results (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from helpers import raw_pages, rows, sorted_rows
from rankscope import schemas
from rankscope.plans.dashboard import dashboard_report
from rankscope.plans.history import daily_rank_change, listing_gaps

R1, R2, R3, R4 = (dt.datetime(2025, 1, day, 10, 0, 1) for day in (1, 2, 3, 5))


def card(id_, name="n", brand="B", basic=None):
    sizes = [] if basic is None else [{"price": {"basic": basic}}]
    return {"id": id_, "name": name, "brand": brand, "rating": 4.5, "feedbacks": 3, "sizes": sizes}


def landed(spark):
    first = {"products": [card(1, basic=2500), card("7"), {"name": "x"}, card(2)]}
    pages = [
        {"created_at": R1, "city": "X", "query": "a", "page": 1, "status": 200, "body": first},
        {"created_at": R1, "city": "X", "query": "a", "page": 1, "status": 200, "body": first},
        {"created_at": R1, "city": "X", "query": "a", "page": 2, "status": 200, "body": {"products": [card(3, brand=None)]}},
        {"created_at": R1, "city": "X", "query": "a", "page": 3, "status": 200, "body": {"products": [card(9)]}},
        {"created_at": R2, "city": "X", "query": "b", "page": 1, "status": 500, "body": "<html>"},
        {"created_at": R2, "city": "X", "query": "b", "page": 2, "status": 200, "body": {"products": [card(2, "new"), card(1), card(1, "later")]}},
        {"created_at": R2, "city": "X", "query": "B", "page": 1, "status": 200, "body": {"products": [card(5.5), card(3, "n", "b")]}},
    ]
    return raw_pages(spark, pages)


def stored(spark, values):
    return spark.createDataFrame([("n", "B", position, 5, run, query, city) for position, run, query, city in values], schemas.POSITIONS)


def test_daily_rank_change(spark):
    table = stored(spark, [(10, R1, "a", "X"), (20, R1, "a", "X"), (5, R4, "a", "X"), (7, R2, "a", "Y"), (None, R2, "a", "X"), (1, None, "a", "X")])
    day1, day2, day5 = R1.date(), R2.date(), R4.date()
    expected = [("B n", "a", "X", day1, 15.0, None, None), ("B n", "a", "X", day5, 5.0, day1, -10.0), ("B n", "a", "Y", day2, 7.0, None, None)]
    assert rows(daily_rank_change(table)) == sorted_rows(expected)


def test_listing_gaps(spark):
    table = stored(spark, [(1, R1, "a", "X"), (1, R1, "a", "X"), (1, R4, "a", "X"), (1, R2, "b", "X"), (1, R3, "b", "X"), (1, R3, None, "X"), (1, None, "a", "X")])
    assert rows(listing_gaps(table)) == [("X", "a", R1, R4, 2)]
