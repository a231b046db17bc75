"""Price watch: every change of a product's price in a city, kept right while landed pages arrive in any order.

State is kept per product and city: its price in every run so far. A page that
arrives late can change the price of its run, and with it the change reported for
the next run. Both are then reported again, and readers take the latest report
of each run. A micro-batch that is replayed overwrites its own reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rankscope import schemas
from rankscope.functions import get_array, get_double
from rankscope.operators.pages import MAX_PAGE, MISSING_PRICE, first_size_price, unranked_cards
from rankscope.operators.products import card_id

REPORT = "product_id long, city string, created_at timestamp_ntz, previous_run timestamp_ntz, old_price int, new_price int"
BATCH_COLUMN = "batch_id"
# One run's price as it is kept in the state.
_PRICES = np.dtype([("run", "<i8"), ("price", "<i4")])


def card_prices(raw_pages: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """``product_id``, ``city``, ``created_at`` and ``price`` of every card that has an id and a price."""

    def detail(card: F.Column) -> F.Column:
        price = first_size_price(F.size(get_array(card, "$.sizes")), get_double(card, "$.sizes[0].price.basic"))
        return F.struct(card_id(card).alias("product_id"), price.alias("price"))

    cards = unranked_cards(raw_pages, detail, max_page).where(f"product_id is not null and price != {MISSING_PRICE}")
    return cards.select("product_id", "city", "created_at", "price")


def merge_prices(known: np.ndarray, runs: np.ndarray, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prices per run, in order, with the lowest of old and new; and the places whose step from the run before is new."""
    all_runs, place = np.unique(np.concatenate([known["run"], runs]), return_inverse=True)
    before, after = (np.full(len(all_runs), np.iinfo(np.int32).max, np.int64) for _ in range(2))
    np.minimum.at(before, place[: len(known)], known["price"])
    np.minimum.at(after, place, np.concatenate([known["price"], prices]))
    merged = np.empty(len(all_runs), _PRICES)
    merged["run"], merged["price"] = all_runs, after
    changed = np.flatnonzero(before != after)
    steps = np.union1d(changed, changed + 1)
    return merged, steps[(steps > 0) & (steps < len(merged))]


def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the arrived prices of one product in one city to its state, and report the steps that they alter."""
    arrived = pd.concat(frames, ignore_index=True)
    known = np.frombuffer(state.get[0], _PRICES) if state.exists else np.empty(0, _PRICES)
    runs = arrived["created_at"].to_numpy("datetime64[us]").astype(np.int64)
    merged, steps = merge_prices(known, runs, arrived["price"].to_numpy(np.int64))
    state.update((merged.tobytes(),))
    if not len(steps):
        return
    stamps = merged["run"].astype("datetime64[us]")
    yield pd.DataFrame(
        {
            "product_id": np.full(len(steps), key[0], np.int64),
            "city": np.full(len(steps), key[1], object),
            "created_at": stamps[steps],
            "previous_run": stamps[steps - 1],
            "old_price": merged["price"][steps - 1],
            "new_price": merged["price"][steps],
        }
    )


def start_price_watch(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the watch over the Parquet files landing in ``landing``; it resumes from ``checkpoint`` after a stop."""
    reader = spark.readStream.schema(schemas.RAW_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    prices = card_prices(reader.parquet(landing))
    reports = prices.groupBy("product_id", "city").applyInPandasWithState(
        watch, REPORT, "prices binary", "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(output)

    writer = reports.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_price_changes(spark: SparkSession, output: str) -> DataFrame:
    """The changes as they stand now: the latest report of each product, city and run, where the price differs."""
    reports = spark.read.schema(f"{REPORT}, {BATCH_COLUMN} long").parquet(output)
    latest = reports.groupBy("product_id", "city", "created_at").agg(
        F.max_by(F.struct("previous_run", "old_price", "new_price"), BATCH_COLUMN).alias("latest")
    )
    return latest.select("product_id", "city", "created_at", "latest.*").where("old_price != new_price")
