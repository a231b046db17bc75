"""The ingest against a plain-Python model of the same rules, on generated runs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import one_column, raw_pages, rows, sorted_rows
from rankscope.operators import pages as P

BRANDS = ["A", "B"]
RUNS = [dt.datetime(2025, 1, 1, 10, 0, 1), dt.datetime(2025, 1, 1, 11, 0, 2)]

sizes = st.one_of(
    st.just("missing"),
    st.just(None),
    st.just([]),
    st.lists(st.builds(lambda b: {"price": {"basic": b}}, st.integers(0, 3_000_000)), min_size=1, max_size=2),
    st.just([{}]),
)
card = st.fixed_dictionaries(
    {
        "brand": st.sampled_from(["A", "B", "Z", "a", None, "missing"]),
        "name": st.sampled_from(["n1", "n2", None, "missing"]),
        "sizes": sizes,
    }
)
body = st.one_of(
    st.builds(lambda cs: {"products": cs}, st.lists(card, max_size=4)),
    st.just({}),
    st.just({"products": None}),
    st.just("<html>"),
)
page = st.fixed_dictionaries(
    {
        "run": st.integers(0, 1),
        "city": st.sampled_from(["X", "Y"]),
        "query": st.sampled_from(["q"]),
        "page": st.integers(1, 3),
        "status": st.sampled_from([200, 200, 200, 429, None]),
        "body": body,
    }
)


def encode(c):
    return {k: v for k, v in c.items() if v != "missing"}


def model(pages):
    """Direct statement of the rules over deduplicated landed pages."""
    unique = {}
    for p in pages:
        unique.setdefault((p["run"], p["city"], p["query"], p["page"]), p)
    bad_runs, out = set(), []
    listings = {}
    for (run, city, query, number), p in sorted(unique.items()):
        if number > 2:
            continue
        b = p["body"]
        if p["status"] is None:
            bad_runs.add(run)
            continue
        if p["status"] != 200:
            continue
        if not isinstance(b, dict) or ("products" in b and b["products"] is None):
            bad_runs.add(run)
            continue
        for c in b.get("products", []):
            pos = listings.get((run, city, query), 0) + 1
            listings[(run, city, query)] = pos
            if "brand" not in c:
                bad_runs.add(run)
                continue
            if c["brand"] in BRANDS:
                s = c.get("sizes")
                if "name" not in c or (s and "price" not in s[0]):
                    bad_runs.add(run)
                    continue
                price = -1
                if s:
                    x = s[0]["price"]["basic"] / 1000
                    price = int(x + 0.5) if x >= 0 else -int(-x + 0.5)
                out.append((c["name"], c["brand"], pos, price, RUNS[run], query, city))
    return [r for r in out if r[4] not in {RUNS[x] for x in bad_runs}]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(page, min_size=1, max_size=8, unique_by=lambda p: (p["run"], p["city"], p["query"], p["page"])))
def test_ingest_matches_model(spark, pages):
    for p in pages:  # the marker stands for a key that is not there, for the engine and the model alike
        if isinstance(p["body"], dict) and p["body"].get("products"):
            p["body"] = {"products": [encode(c) for c in p["body"]["products"]]}
    landed = [
        {
            "created_at": RUNS[p["run"]],
            "city": p["city"],
            "query": p["query"],
            "page": p["page"],
            "status": p["status"],
            "body": json.dumps(p["body"]),
        }
        for p in pages
    ]
    got = rows(P.collect_positions(raw_pages(spark, landed).repartition(3), one_column(spark, "brand", BRANDS)))
    assert got == sorted_rows(model(pages))
