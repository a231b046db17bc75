"""Live listing changes: products that enter or leave a listing's first page, as stored rows arrive in any order.

State is kept per listing (city and phrase): the products it has ever shown,
numbered in order of arrival, and for each day its runs with the numbers of
the products on their first page. The days lie in a map of their own, so rows
that arrive touch their own days and the ones next to them, however long the
history is. Rows of an old run can change what entered or left in that run and
in the one after it. Both are then reported again, and readers take the latest
report of each run. A micro-batch that is replayed overwrites its own reports.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rankscope import schemas
from rankscope.functions import product_label
from rankscope.plans.reports import FIRST_PAGE_SLOTS

REPORT = "created_at timestamp_ntz, city string, query string, previous_run timestamp_ntz, entered array<string>, left array<string>"
BATCH_COLUMN = "batch_id"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A report as the state's tasks make it: times are days since 1970 and microseconds of the day.
_STEP = "city string, query string, day int, micros long, previous_day int, previous_micros long, entered array<string>, left array<string>"
# An entry of a day is the time of a run, then the number of a product in this many bits. Number 0 stands for the run itself.
_BITS = 26
_NUMBER = (1 << _BITS) - 1


class ListingChanges(StatefulProcessor):
    """Adds arrived products to their runs, and reports the steps between runs that this alters."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", "days array<int>")
        self.products = handle.getValueState("products", "products array<string>")
        self.shown = handle.getMapState("shown", "day int", "entries binary")

    def _entries(self, day: int) -> np.ndarray:
        return np.frombuffer(self.shown.getValue((day,))[0], dtype=np.int64)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        known = list(self.products.get()[0]) if self.products.exists() else []
        numbers = {product: n for n, product in enumerate(known, 1)}
        arrived = pd.concat([_day_entries(frame, numbers) for frame in rows])
        days = list(self.days.get()[0]) if self.days.exists() else []
        entries, altered = {}, {}
        for day, found in arrived.groupby("day")["entry"]:
            before = self._entries(int(day)) if day in days else np.empty(0, np.int64)
            entries[int(day)] = np.union1d(before, found)
            if len(entries[int(day)]) > len(before):
                self.shown.updateValue((int(day),), (entries[int(day)].tobytes(),))
                altered[int(day)] = np.setdiff1d(found, before) >> _BITS
        if not altered:
            return
        if len(numbers) > len(known):
            self.products.update((list(numbers),))
        if not altered.keys() <= set(days):
            days = sorted({*days, *altered})
            self.days.update((days,))
        for day in altered:
            at = bisect_left(days, day)
            for near in days[max(at - 1, 0) : at + 2]:
                if near not in entries:
                    entries[near] = self._entries(near)
        yield _altered_steps(entries, altered, list(numbers)).assign(city=key[0], query=key[1])

    def close(self) -> None:
        """Nothing is held beyond the state."""


def _day_entries(rows: pd.DataFrame, numbers: dict[str, int]) -> pd.DataFrame:
    """The distinct entries of ``rows`` with their days; products without a number get the next one in ``numbers``."""
    places, products = pd.factorize(rows["product"])
    of_product = np.array([*(numbers.setdefault(p, len(numbers) + 1) for p in products), 0], dtype=np.int64)
    run = rows["micros"].to_numpy(np.int64) << _BITS
    entry = np.concatenate((run, run | of_product[places]))
    return pd.DataFrame({"day": np.tile(rows["day"].to_numpy(np.int64), 2), "entry": entry}).drop_duplicates()


def _altered_steps(entries: dict[int, np.ndarray], altered: dict[int, np.ndarray], products: list) -> pd.DataFrame:
    """What entered and left in each altered run and in the run after it.

    ``entries`` holds the days with ``altered`` runs and the known days next to them.
    """
    order = sorted(entries)
    entry = np.concatenate([entries[day] for day in order])
    product, is_run = entry & _NUMBER, (entry & _NUMBER) == 0
    day = np.repeat(order, [len(entries[d]) for d in order])[is_run]
    micros = entry[is_run] >> _BITS
    touched = np.concatenate([np.isin(e[(e & _NUMBER) == 0] >> _BITS, altered.get(d, [])) for d, e in sorted(entries.items())])
    steps = np.flatnonzero(touched[1:] | touched[:-1]) + 1
    # Products are compared by their place in text order, so that what changed comes out sorted.
    in_order = np.array(sorted(range(len(products)), key=products.__getitem__), dtype=np.int64)
    rank = np.empty_like(in_order)
    rank[in_order] = np.arange(len(products))
    texts = np.array(products, dtype=object)[in_order]
    now = np.sort(((np.cumsum(is_run) - 1) << _BITS)[~is_run] | rank[product[~is_run] - 1])
    before = now + (1 << _BITS)

    def changed(these: np.ndarray, others: np.ndarray) -> pd.Series:
        only = np.setdiff1d(these, others, assume_unique=True)
        first, end = np.searchsorted(only, steps << _BITS), np.searchsorted(only, (steps + 1) << _BITS)
        found = texts[only & _NUMBER]
        return pd.Series([found[i:j] for i, j in zip(first, end)], dtype=object)

    return pd.DataFrame(
        {
            "city": None,
            "query": None,
            "day": day[steps],
            "micros": micros[steps],
            "previous_day": day[steps - 1],
            "previous_micros": micros[steps - 1],
            "entered": changed(now, before),
            "left": changed(before, now),
        }
    )


def first_page(positions: DataFrame, slots: int = FIRST_PAGE_SLOTS) -> DataFrame:
    """``city``, ``query``, the run's ``day`` and ``micros``, and ``product``, which is null beyond the first page."""
    shown = F.when(F.col("position") <= slots, product_label("brand", "name"))
    seconds = F.hour("created_at") * 3600 + F.minute("created_at") * 60 + F.expr("extract(SECOND FROM created_at)")
    return positions.where("created_at is not null").select(
        "city", "query", F.unix_date(F.to_date("created_at")).alias("day"), (seconds * 1_000_000).cast("long").alias("micros"), shown.alias("product")
    )


def _moment(day: str, micros: str) -> F.Column:
    return F.expr(f"timestamp_ntz'1970-01-01' + make_dt_interval({day}, 0, 0, cast({micros} as decimal(18, 0)) / 1000000)")


def start_listing_changes(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start over the positions files landing in ``landing``; a stopped query resumes from ``checkpoint``."""
    reader = spark.readStream.schema(schemas.POSITIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = first_page(reader.parquet(landing)).groupBy("city", "query").transformWithStateInPandas(ListingChanges(), _STEP, "update", "none")

    def write(batch: DataFrame, batch_id: int) -> None:
        run, previous = _moment("day", "micros").alias("created_at"), _moment("previous_day", "previous_micros").alias("previous_run")
        numbered = batch.select(run, "city", "query", previous, "entered", "left", F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(output)

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    # Keyed maps need the RocksDB store. A query keeps the session's settings as they are when it starts.
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(PROVIDER, before)


def read_listing_changes(spark: SparkSession, output: str) -> DataFrame:
    """The changes as they stand now, with the columns of ``listing_churn``: the latest report of each listing and run."""
    reports = spark.read.schema(f"{REPORT}, {BATCH_COLUMN} long").parquet(output)
    latest = reports.groupBy("created_at", "city", "query").agg(F.max_by(F.struct("previous_run", "entered", "left"), BATCH_COLUMN).alias("r"))

    def changed(products: str, change: str) -> F.Column:
        return F.transform(F.col(f"r.{products}"), lambda p: F.struct(p.alias("product"), F.lit(change).alias("change")))

    rows = latest.select("*", F.explode(F.concat(changed("entered", "entered"), changed("left", "left"))).alias("c"))
    return rows.select("created_at", "city", "query", "r.previous_run", "c.product", "c.change")
