"""What a dashboard showed when it was opened: the search results of that moment, and the usual range of prices and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions import day_of, product_label, to_zone
from rankscope.operators.sizing import value_list
from rankscope.plans.dashboard import shown_days
from rankscope.plans.reports import TRACKER_ZONE
from rankscope.sources.staging import stage_table

# Values that a quantile summary keeps: ranks are then off by a few thousandths at most.
SUMMARY_SIZE = 1000
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def shelf_at_opening(positions: DataFrame, views: DataFrame, zone: str = TRACKER_ZONE) -> DataFrame:
    """Per view, city and phrase: the stored products of the latest run that the view could see, at their best positions.

    A view sees runs up to its opening, within its days and cities. Runs and
    openings of a listing are put in one sequence, in which each opening takes
    the last run before it, so no opening is compared with every run. Cards are
    joined only for the runs found.
    """
    rows = positions.select("city", "query", "created_at", product_label("brand", "name").alias("product"), "position").dropna()
    runs = stage_table(rows.select("city", "query", "created_at").distinct(), "listing-runs")
    day_after = F.col("to_day").cast("timestamp_ntz") + F.expr("interval 1 day") - F.expr("interval 1 microsecond")
    every_city = value_list(runs, "city").scalar()
    asked = views.select(
        "opened_at",
        F.explode(F.when(F.size("cities") > 0, F.array_distinct("cities")).otherwise(every_city)).alias("city"),
        F.col("from_day").cast("timestamp_ntz").alias("since"),
        F.least(to_zone("opened_at", "UTC", zone), day_after).alias("at"),
    )
    openings = asked.join(runs.select("city", "query").distinct(), "city")
    sequence = runs.select("city", "query", F.col("created_at").alias("at"), F.col("created_at").alias("run")).unionByName(
        openings, allowMissingColumns=True
    )
    until_now = Window.partitionBy("city", "query").orderBy("at", F.col("run").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    found = sequence.withColumn("last_run", F.last("run", ignorenulls=True).over(until_now)).where(
        "opened_at is not null and last_run >= coalesce(since, last_run)"
    )
    shown = found.select("opened_at", "city", "query", "last_run").join(
        rows.withColumnRenamed("created_at", "last_run"), ["city", "query", "last_run"]
    )
    return shown.groupBy("opened_at", "city", "query", "product", "last_run").agg(F.min("position").alias("position"))


def dashboard_quartiles(positions: DataFrame, views: DataFrame) -> DataFrame:
    """Per view and brand: impressions, and quartiles of price and position over the rows that the view's filters keep.

    The history is summarised once per day, city and brand. Summaries have a
    bounded size and can be merged, so every view adds up those of its days and
    cities. Up to ``SUMMARY_SIZE`` values quartiles are exact.
    """
    values = ("price", "position")
    daily = positions.groupBy(day_of("created_at").alias("day"), "city", "brand").agg(
        F.count(F.lit(1)).alias("impressions"),
        *[F.count(v).alias(f"{v}_count") for v in values],
        *[F.kll_sketch_agg_bigint(F.col(v).cast("long"), SUMMARY_SIZE).alias(v) for v in values],
    )
    daily = stage_table(daily, "quantile-summaries")
    shown = shown_days(views, daily).withColumnRenamed("day", "shown_day")
    matching = daily.join(shown, F.col("day").eqNullSafe(F.col("shown_day")))
    matching = matching.where(F.col("chosen").isNull() | F.array_contains("chosen", F.col("city")))
    merged = matching.groupBy("opened_at", "brand").agg(
        F.sum("impressions").alias("impressions"),
        *[F.sum(f"{v}_count").alias(f"{v}_count") for v in values],
        *[F.kll_merge_agg_bigint(v, SUMMARY_SIZE).alias(v) for v in values],
    )
    quartiles = [
        F.when(F.col(f"{v}_count") > 0, F.kll_sketch_get_quantile_bigint(v, F.lit(p))).cast("int").alias(f"{v}_{name}")
        for v in values
        for name, p in QUARTILES.items()
    ]
    return merged.select("opened_at", "brand", "impressions", *quartiles)
