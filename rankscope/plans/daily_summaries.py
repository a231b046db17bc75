"""Reports from stored daily summaries, so that they don't read the whole history each hour.

Three small tables are kept per calendar day: rows and price sums per hour, the
distinct cities and phrases, and the dashboard's daily sums per product. When
rows of a day are stored, changed or taken back, ``refresh`` computes that day anew
and leaves all others alone. Everything in the summaries can be added up or
merged exactly, so the reports equal those over the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions import day_of, hour_bucket, ratio, round_mean_to_int, round_to_int
from rankscope.operators.aggregates import mean_of_running, running_means
from rankscope.operators.filters import city_filter
from rankscope.plans.dashboard import daily_sums
from rankscope.plans.reports import SLOTS
from rankscope.sources.staging import stage_table
from rankscope.sources.tables import PARTITION_COLUMN

HOURS = "hour timestamp_ntz, rows long, price_sum long, price_count long, day date"
VALUES = "kind string, value string, rows long, day date"
PRODUCTS = (
    "city string, brand string, product string, query string, rows long, pos_sum long, pos_count long, price_sum long, price_count long, day date"
)


def hourly_sums(positions: DataFrame) -> DataFrame:
    """Per hour: rows, and sum and count of prices."""
    hours = positions.groupBy(hour_bucket("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("price").alias("price_sum"), F.count("price").alias("price_count")
    )
    return hours.withColumn("day", F.to_date("hour"))


def daily_values(positions: DataFrame) -> DataFrame:
    """The distinct cities and phrases of each day with their numbers of rows."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("city", "query")]))
    found = positions.select(day_of("created_at").alias("day"), pairs.alias("v")).select("day", "v.*").where("value is not null")
    return found.groupBy("day", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))


def on_days(positions: DataFrame, days: Sequence[dt.date | None]) -> DataFrame:
    """Rows of the given days; None stands for rows without a stamp. Day folders are pruned if the table has them."""
    column = F.col(PARTITION_COLUMN) if PARTITION_COLUMN in positions.columns else day_of("created_at")
    wanted = column.isin([d for d in days if d is not None])
    return positions.where(F.coalesce(wanted, F.lit(None in days)))


def refresh(positions: DataFrame, location: str, days: Sequence[dt.date | None] | None = None) -> None:
    """Compute the summaries of ``days`` anew from the stored rows; of all days that have rows if none are given.

    Name every day in which rows were added, changed or removed. Doing it again changes nothing.
    """
    spark = positions.sparkSession
    rows = positions if days is None else on_days(positions, days)
    # A day that has lost all its rows is overwritten too, by a row that counts nothing.
    empty = spark.createDataFrame([(day, 0) for day in days or []], "day date, rows long")
    tables = {"hours": (hourly_sums, HOURS), "values": (daily_values, VALUES), "products": (daily_sums, PRODUCTS)}
    for name, (summary, schema) in tables.items():
        found = summary(rows).unionByName(empty, allowMissingColumns=True)
        columns = spark.createDataFrame([], schema).columns
        found.select(*columns).repartitionByRange("day", columns[0]).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("day").parquet(f"{location}/{name}")


def _read(spark: SparkSession, location: str, name: str, schema: str, from_day: dt.date | None, to_day: dt.date | None) -> DataFrame:
    table = spark.read.schema(schema).parquet(f"{location}/{name}").where("rows > 0")
    if from_day is not None:
        table = table.where(F.col("day") >= F.lit(from_day))
    return table if to_day is None else table.where(F.col("day") <= F.lit(to_day))


def distinct_dimensions(spark: SparkSession, location: str, from_day: dt.date | None = None, to_day: dt.date | None = None) -> DataFrame:
    """One row: the exact numbers of cities and phrases with rows in any range of days."""
    values = _read(spark, location, "values", VALUES, from_day, to_day)
    return values.agg(*[F.count_distinct(F.when(F.col("kind") == c, F.col("value"))).alias(n) for c, n in (("city", "n_cities"), ("query", "n_queries"))])


def hourly_trend(spark: SparkSession, location: str, slots: int = SLOTS) -> DataFrame:
    """Per hour: impressions, share of the result slots and rounded mean price, in time order."""
    counts = stage_table(distinct_dimensions(spark, location), "dimension-counts")
    share = ratio(F.col("rows"), counts.select("n_cities").scalar(), counts.select("n_queries").scalar(), F.lit(slots))
    hours = _read(spark, location, "hours", HOURS, None, None)
    return hours.select(
        "hour", F.col("rows").alias("impressions"), share.alias("presence_share"), round_to_int(ratio("price_sum", "price_count")).alias("avg_price")
    ).orderBy(F.asc_nulls_last("hour"))


def product_query_position(
    spark: SparkSession, location: str, from_day: dt.date | None = None, to_day: dt.date | None = None, cities: Sequence[str] | None = None
) -> DataFrame:
    """Per product and phrase: the rounded mean of running daily mean positions, under the filters."""
    keys = ["product", "query"]
    sums = city_filter(_read(spark, location, "products", PRODUCTS, from_day, to_day), cities)
    daily = sums.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in ("rows", "pos_sum", "pos_count")])
    return mean_of_running(running_means(daily, keys), keys).select(*keys, round_mean_to_int("avg_running").alias("avg_position"))
