"""The price watch over made-up pages that arrive in random order, with restarts, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from helpers import raw_pages, rows, sorted_rows
from rankscope.streaming.price_watch import read_price_changes, start_price_watch

START = dt.datetime(2025, 1, 1, 0, 0, 1, 123456)


def card(chance):
    made = {"id": chance.choice([1, 2, 3, "4", None, 5.5]), "name": "n", "brand": "B"}
    if chance.random() < 0.9:
        made["sizes"] = [{"price": {"basic": chance.choice([1000, 2000, 2400, 3000])}}] if chance.random() < 0.9 else []
    return made


def test_changes_do_not_depend_on_arrival(spark, scratch):
    chance = random.Random(12)
    pages = [
        {"created_at": START + dt.timedelta(hours=h), "city": city, "query": query, "page": page, "status": chance.choice([200, 200, 200, 500]),
         "body": {"products": [card(chance) for _ in range(3)]}}
        for h in range(9) for city in "XY" for query in "pq" for page in (1, 2, 3)
    ]
    lowest = defaultdict(dict)
    for p in pages:
        for c in p["body"]["products"] if p["status"] == 200 and p["page"] < 3 else []:
            if type(c["id"]) is int and c.get("sizes"):
                price = int(c["sizes"][0]["price"]["basic"] / 1000 + 0.5)
                runs = lowest[c["id"], p["city"]]
                runs[p["created_at"]] = min(price, runs.get(p["created_at"], price))
    wanted = []
    for (product, city), runs in lowest.items():
        order = sorted(runs)
        wanted += [(product, city, run, last, runs[last], runs[run]) for last, run in zip(order, order[1:]) if runs[last] != runs[run]]
    arriving = pages + chance.choices(pages, k=20)
    chance.shuffle(arriving)
    for part in range(3):
        raw_pages(spark, arriving[part::3]).repartition(2).write.mode("append").parquet(f"{scratch}/landing")
        start_price_watch(spark, f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/checkpoint", max_files_per_trigger=1).awaitTermination()
    assert wanted and rows(read_price_changes(spark, f"{scratch}/changes")) == sorted_rows(wanted)
