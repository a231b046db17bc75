"""Queries without reference SQL against brute-force Python versions over the test tables."""

from __future__ import annotations

import json
import os

import pytest

from rankscope.plans import folder_jobs as J
from rankscope.sources.tables import TableFolder


def python_products(body):
    """What the typed products of one body should be, parsed with Python's json."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    if "products" not in doc:
        return []
    items = doc["products"]
    if not isinstance(items, list):
        return None
    out = []
    for c in items:
        if not isinstance(c, dict):
            out.append(None)
            continue
        sizes = c.get("sizes")
        if isinstance(sizes, list):
            typed = []
            for s in sizes:
                price = s.get("price") if isinstance(s, dict) else None
                basic = price.get("basic") if isinstance(price, dict) else None
                typed.append({"price": None if not isinstance(price, dict) else {"basic": None if basic is None else float(basic)}})
            sizes = typed
        else:
            sizes = None
        out.append({"name": c.get("name"), "brand": c.get("brand"), "sizes": sizes})
    return out


def as_plain(value):
    if hasattr(value, "asDict"):
        return {k: as_plain(v) for k, v in value.asDict().items()}
    if isinstance(value, list):
        return [as_plain(v) for v in value]
    return value


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_decode_page_matches_python_json(spark, data_root, name):
    folder = os.path.join(data_root, name)
    pages = TableFolder(spark, folder).raw_pages().where("status = 200").collect()
    want = {}
    for p in pages:
        want[(p["created_at"], p["city"], p["query"], p["page"])] = python_products(p["body"])
    got = {
        (r["created_at"], r["city"], r["query"], r["page"]): (as_plain(r["products"]), r["corrupt"])
        for r in J.decode_page(spark, folder).collect()
    }
    assert set(got) == set(want)
    for key, products in want.items():
        assert got[key] == (products, products is None), key


def test_pivot_is_the_position_table_reshaped(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pivot = J.product_query_pivot(spark, folder)
    phrases = sorted({r["query"] for r in TableFolder(spark, folder).search_queries().collect()})
    assert pivot.columns == ["product"] + phrases
    long = {(r["product"], r["query"]): r["avg_position"] for r in J.product_query_position(spark, folder).collect()}
    products = {p for p, q in long if q in phrases}
    got = {r["product"]: r for r in pivot.collect()}
    assert set(got) == products
    for product, row in got.items():
        for q in phrases:
            assert row[q] == long.get((product, q))
