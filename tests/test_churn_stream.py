"""Live listing changes against a full recompute, with rows that arrive late, twice and with nulls."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import pandas as pd
from helpers import rows, sorted_rows
from rankscope import schemas
from rankscope.streaming.churn_stream import ListingChanges, read_listing_changes, start_listing_changes

START = dt.datetime(2025, 3, 30, 0, 30, 1, 123457)  # clocks change during this night in many zones


def stored(spark, found):
    columns = [f.name for f in schemas.POSITIONS.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in found], schemas.POSITIONS)


def arrive(spark, scratch, table):
    table.write.mode("append").parquet(f"{scratch}/landing")
    start_listing_changes(spark, f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/checkpoint").awaitTermination()
    return read_listing_changes(spark, f"{scratch}/changes")


def test_a_late_run_corrects_the_run_after_it(spark, scratch):
    first, middle, last = (START + dt.timedelta(hours=h) for h in range(3))

    def row(run, name, position=1):
        return {"created_at": run, "city": "X", "query": "q", "brand": "B", "name": name, "position": position, "price": 1}

    found = arrive(spark, scratch, stored(spark, [row(first, "a"), row(last, "b")]))
    assert rows(found) == sorted_rows([(last, "X", "q", first, "B b", "entered"), (last, "X", "q", first, "B a", "left")])
    found = arrive(spark, scratch, stored(spark, [row(middle, "b"), row(middle, "c", 101)]))
    assert rows(found) == sorted_rows([(middle, "X", "q", first, "B b", "entered"), (middle, "X", "q", first, "B a", "left")])


class Store:
    """The part of a state handle that is used here, with a count of the map's reads and writes."""

    def __init__(self):
        self.held, self.calls = {}, 0

    def getValueState(self, name, schema):
        return SimpleNamespace(exists=lambda: name in self.held, get=lambda: self.held[name], update=lambda v: self.held.update({name: v}))

    def getMapState(self, name, key, value):
        return SimpleNamespace(getValue=lambda k: self._counted(k), updateValue=lambda k, v: self._counted(k, v))

    def _counted(self, key, value=None):
        self.calls += 1
        if value is not None:
            self.held[key] = value
        return self.held[key]


def test_state_is_read_and_written_per_day_not_per_run():
    store, job = Store(), ListingChanges()
    job.init(store)
    hours = pd.DataFrame([{"day": d, "micros": h, "product": f"B {h % 3}"} for d in range(2) for h in range(24)])
    found = pd.concat(job.handleInputRows(("X", "q"), iter([hours]), None))
    assert len(found) == 47 and store.calls <= 4
    assert list(found["entered"].iloc[0]) == ["B 1"] and list(found["left"].iloc[0]) == ["B 0"]
