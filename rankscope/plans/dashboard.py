"""The filtered dashboard for every opening of it, in one pass over the history.

Each view has its own day range and cities. The history is read once and
reduced to daily sums per city, brand, product and phrase. All tables add
these up further and join them to the days that each view shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions import day_label, day_of, product_label, ratio, round_mean_to_int, round_to_int
from rankscope.operators.aggregates import mean_of_running, running_means
from rankscope.operators.numbering import NUMBER, numbered_keys
from rankscope.sources.staging import stage_table

_SUMS = ["rows", "pos_sum", "pos_count", "price_sum", "price_count"]


def daily_sums(positions: DataFrame) -> DataFrame:
    """Per day, city, brand, product and phrase: rows, and sums and counts of positions and prices."""
    rows = positions.select("*", day_of("created_at").alias("day"), product_label("brand", "name").alias("product"))
    return rows.groupBy("day", "city", "brand", "product", "query").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("position").alias("pos_sum"),
        F.count("position").alias("pos_count"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def fewer_keys(sums: DataFrame, *keys: str) -> DataFrame:
    """``daily_sums`` added up per day, city and ``keys`` only."""
    return sums.groupBy("day", "city", *keys).agg(*[F.sum(c).alias(c) for c in _SUMS])


def shown_days(views: DataFrame, days: DataFrame) -> DataFrame:
    """(``opened_at``, ``chosen``, ``day``): the days that each view shows, and its cities (null for all).

    Open ends reach to the first and last ``day`` of ``days``. A view without any day
    filter also shows rows without a stamp, as a null day.
    """
    first, last = (days.agg(f("day").alias("day")).scalar() for f in (F.min, F.max))
    ends = views.select(
        "opened_at",
        F.when(F.size("cities") > 0, F.col("cities")).alias("chosen"),
        F.greatest("from_day", first).alias("start"),
        F.least("to_day", last).alias("end"),
        (F.col("from_day").isNull() & F.col("to_day").isNull()).alias("unlimited"),
    )
    none = F.array().cast("array<date>")
    days = F.when(F.col("start") <= F.col("end"), F.sequence("start", "end")).otherwise(none)
    undated = F.when(F.col("unlimited"), F.array(F.lit(None).cast("date"))).otherwise(none)
    return ends.select("opened_at", "chosen", F.explode(F.concat(days, undated)).alias("day"))


def per_view(sums: DataFrame, days: DataFrame, *keys: str) -> DataFrame:
    """``daily_sums`` added up per view and ``keys``, over the days and cities that the view shows."""
    shown = days.withColumnRenamed("day", "shown_day")
    matching = sums.join(shown, F.col("day").eqNullSafe(F.col("shown_day")))
    matching = matching.where(F.col("chosen").isNull() | F.array_contains("chosen", F.col("city")))
    return matching.groupBy("opened_at", *keys).agg(*[F.sum(c).alias(c) for c in _SUMS])


def view_brands(sums: DataFrame, shown: DataFrame) -> DataFrame:
    """Per view and brand: impressions, their share of the view's, and rounded mean position and price."""
    found = per_view(fewer_keys(sums, "brand"), shown, "brand")
    total = F.sum("rows").over(Window.partitionBy("opened_at"))
    return found.select(
        "opened_at",
        "brand",
        F.col("rows").alias("impressions"),
        ratio(F.col("rows"), total).alias("share"),
        round_to_int(ratio("pos_sum", "pos_count")).alias("avg_position"),
        round_to_int(ratio("price_sum", "price_count")).alias("avg_price"),
    )


def view_days(sums: DataFrame, shown: DataFrame) -> DataFrame:
    """Per view and day label: impressions and unrounded mean price."""
    found = per_view(fewer_keys(sums), shown, "day")
    return found.select(
        "opened_at", day_label("day").alias("day"), F.col("rows").alias("impressions"), ratio("price_sum", "price_count").alias("avg_price")
    )


def view_products(sums: DataFrame, shown: DataFrame) -> DataFrame:
    """Per view, product and phrase: the rounded mean of the running daily mean positions.

    Every view has a row per product, phrase and day on the way, so a number stands for product and phrase until the end.
    """
    number, names = numbered_keys(sums, "product", "query")
    found = per_view(fewer_keys(sums.withColumn(NUMBER, number), NUMBER), shown, NUMBER, "day")
    keys = ["opened_at", NUMBER]
    means = mean_of_running(running_means(found, keys), keys).select(*keys, round_mean_to_int("avg_running").alias("avg_position"))
    return means.join(names, NUMBER).select("opened_at", "product", "query", "avg_position")


def dashboard_report(positions: DataFrame, views: DataFrame, target: str) -> DataFrame:
    """Write all tables of every view to new folders under ``target``; returns the brand table.

    ``target`` gets ``daily`` (``view_days``), ``products`` (``view_products``)
    and ``brands`` (``view_brands``).
    """
    sums = stage_table(daily_sums(positions), "daily-sums")
    shown = shown_days(views, sums)
    tables = {"daily": view_days, "products": view_products, "brands": view_brands}
    for name, table in tables.items():
        table(sums, shown).write.mode("errorifexists").parquet(f"{target}/{name}")
    return positions.sparkSession.read.parquet(f"{target}/brands")
