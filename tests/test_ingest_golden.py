"""Ranking, filtering and pricing of landed pages on small hand-made runs."""

from __future__ import annotations

import pytest

from helpers import RUN, one_column, raw_pages, rows, sorted_rows
from rankscope.operators import pages as P

# Made-up search results for one run: a listing over three pages and one
# whose first page failed.
RED_DRESS = [
    {
        "city": "X",
        "query": "red dress",
        "page": 1,
        "status": 200,
        "body": {
            "products": [
                {"name": "p1", "brand": "A", "sizes": [{"price": {"basic": 124500}}, {"price": {"basic": 999000}}]},
                {"name": "z", "brand": "Z"},
                {"name": "p2", "brand": "B", "sizes": []},
            ]
        },
    },
    {
        "city": "X",
        "query": "red dress",
        "page": 2,
        "status": 200,
        "body": {"products": [{"name": "p3", "brand": "a"}, {"name": "p1", "brand": "A", "sizes": [{"price": {"basic": 124499}}]}]},
    },
    {"city": "X", "query": "red dress", "page": 3, "status": 200, "body": {"products": [{"name": "p4", "brand": "A"}]}},
]
HAT = [
    {"city": "X", "query": "hat", "page": 1, "status": 429, "body": {}},
    {"city": "X", "query": "hat", "page": 2, "status": 200, "body": {"products": [{"name": None, "brand": "B"}]}},
]
EXPECTED = [
    ("p1", "A", 1, 125, RUN, "red dress", "X"),
    ("p2", "B", 3, -1, RUN, "red dress", "X"),
    ("p1", "A", 5, 124, RUN, "red dress", "X"),
    (None, "B", 1, -1, RUN, "hat", "X"),
]


def brands(spark):
    return one_column(spark, "brand", ["A", "B"])


def test_golden_positions(spark):
    out = P.collect_positions(raw_pages(spark, RED_DRESS + HAT), brands(spark))
    assert out.columns == ["name", "brand", "position", "price", "created_at", "query", "city"]
    assert rows(out) == sorted_rows(EXPECTED)


def test_copies_of_a_landed_page_count_once(spark):
    out = P.collect_positions(raw_pages(spark, RED_DRESS + RED_DRESS[:1] + HAT), brands(spark))
    assert rows(out) == sorted_rows(EXPECTED)


def test_listing_position_counts_every_card_before_the_brand_filter(spark):
    out = P.listing_position(raw_pages(spark, RED_DRESS + HAT))
    got = {(r["query"], r["page"], r["idx"]): r["position"] for r in out.collect()}
    assert got == {
        ("red dress", 1, 0): 1,
        ("red dress", 1, 1): 2,
        ("red dress", 1, 2): 3,
        ("red dress", 2, 0): 4,
        ("red dress", 2, 1): 5,
        ("hat", 2, 0): 1,
    }


def test_empty_brand_list_keeps_nothing(spark):
    out = P.collect_positions(raw_pages(spark, RED_DRESS + HAT), one_column(spark, "brand", []))
    assert out.count() == 0


def test_brand_match_is_exact(spark):
    # "a" is not "A", and a trailing blank makes another brand.
    out = P.collect_positions(raw_pages(spark, RED_DRESS), one_column(spark, "brand", ["a", "B "]))
    assert rows(out) == [("p3", "a", 4, -1, RUN, "red dress", "X")]


def test_non_ascii_and_escaped_text(spark):
    body = '{"products":[{"name":"\\u041f\\u043b\\u0430\\u0442\\u044c\\u0435","brand":"Ёлка Home","sizes":[{"price":{"basic":1234.5}}]}]}'
    pages = raw_pages(spark, [{"city": "Северогорск", "query": "платье", "page": 1, "status": 200, "body": body}])
    out = P.collect_positions(pages, one_column(spark, "brand", ["Ёлка Home"]))
    assert rows(out) == [("Платье", "Ёлка Home", 1, 1, RUN, "платье", "Северогорск")]


@pytest.mark.parametrize(
    "basic, price",
    [(124500, 125), (124499, 124), (1500.5, 2), (500, 1), (499, 0), (1234.5, 1), (-500, -1)],
)
def test_price_rounds_half_away_from_zero(spark, basic, price):
    page = {"city": "X", "query": "q", "page": 1, "status": 200, "body": {"products": [{"name": "n", "brand": "A", "sizes": [{"price": {"basic": basic}}]}]}}
    out = P.collect_positions(raw_pages(spark, [page]), one_column(spark, "brand", ["A"]))
    assert [r["price"] for r in out.collect()] == [price]


def test_card_views(spark):
    pages = raw_pages(spark, RED_DRESS + HAT)
    cards = P.explode_cards(pages)
    assert cards.count() == 7  # every status-200 page, page 3 included
    prices = {(r["page"], r["idx"]): r["price"] for r in P.card_prices(pages).collect()}
    assert prices[(1, 0)] == 125 and prices[(1, 1)] == -1 and prices[(1, 2)] == -1
    tracked = P.tracked_cards(pages, brands(spark))
    assert sorted(r["name"] or "" for r in tracked.collect()) == ["", "p1", "p1", "p2", "p4"]


def test_nested_get_and_decode(spark):
    pages = raw_pages(
        spark,
        [
            {"city": "X", "query": "q", "page": 1, "status": 200, "body": {"products": [{"brand": "A", "sizes": [{"price": {"basic": 7}}]}]}},
            {"city": "X", "query": "q", "page": 2, "status": 200, "body": {}},
            {"city": "X", "query": "q", "page": 3, "status": 200, "body": {"products": None}},
            {"city": "X", "query": "q", "page": 4, "status": 200, "body": "<html>"},
        ],
    )
    got = {r["page"]: (r["n_cards"], r["first_brand"], r["first_basic"]) for r in P.nested_get(pages).collect()}
    assert got == {1: (1, "A", 7.0), 2: (0, None, None), 3: (None, None, None), 4: (None, None, None)}
    decoded = {r["page"]: (r["products"], r["corrupt"]) for r in P.decode_page(pages).collect()}
    assert decoded[2] == ([], False)
    assert decoded[3] == (None, True) and decoded[4] == (None, True)
    (card,) = decoded[1][0]
    assert card["brand"] == "A" and card["name"] is None and card["sizes"][0]["price"]["basic"] == 7.0
