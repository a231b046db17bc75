"""Aggregations over the stored impressions.

Each aggregate is a plain ``groupBy``/``agg``, so Spark computes a partial
aggregate on every map task and shuffles only one row per group and task.
Means keep nulls out and the -1 price marker in, as the dashboard does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions import day_of, hour_bucket, product_label


def count_rows(positions: DataFrame) -> DataFrame:
    """One row: the number of stored rows, repeats and nulls included."""
    return positions.agg(F.count(F.lit(1)).alias("rows"))


def distinct_dimensions(positions: DataFrame) -> DataFrame:
    """One row: exact distinct non-null city and query counts."""
    return positions.agg(
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("query").alias("n_queries"),
    )


def attach_scalars(positions: DataFrame) -> DataFrame:
    """Every stored row plus the whole-table ``n_cities`` and ``n_queries``.

    The counts are uncorrelated scalar subqueries: computed once, then read as
    constants by every task, with no join.
    """
    dims = distinct_dimensions(positions)
    return positions.select(
        "*",
        dims.select("n_cities").scalar().alias("n_cities"),
        dims.select("n_queries").scalar().alias("n_queries"),
    )


def grouped_avg(positions: DataFrame, key: str = "city") -> DataFrame:
    """Per ``key`` value (null is a group): rows, mean price (-1 counts) and mean position."""
    return positions.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("price").alias("avg_price"),
        F.avg("position").alias("avg_position"),
    )


def global_avg(positions: DataFrame) -> DataFrame:
    """One row, even on empty input: mean price and mean position."""
    return positions.agg(F.avg("price").alias("avg_price"), F.avg("position").alias("avg_position"))


def grouped_min(positions: DataFrame) -> DataFrame:
    """Per hour: least price and least position."""
    return positions.groupBy(hour_bucket("created_at").alias("hour")).agg(
        F.min("price").alias("min_price"),
        F.min("position").alias("min_position"),
    )


def daily_position_sums(positions: DataFrame) -> DataFrame:
    """Per (product, query, day): rows, sum and count of non-null positions.

    This pre-aggregate is what the running means need; it shrinks the data
    to at most one row per product, phrase and day before any window runs, so
    even a product holding a large share of all rows yields one row a day.
    """
    rows = positions.select(
        product_label("brand", "name").alias("product"),
        "query",
        day_of("created_at").alias("day"),
        "position",
    )
    return rows.groupBy("product", "query", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("position").alias("pos_sum"),
        F.count("position").alias("pos_count"),
    )


def running_means(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``day``, ``rows`` and ``running_avg``: the mean position per ``keys`` up to and including each day.

    ``daily`` has one row per ``keys`` and day with ``rows``, ``pos_sum`` and
    ``pos_count``. The null day sorts after all dates and so covers the whole group.
    """
    upto = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_last("day"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mean = F.try_divide(F.sum("pos_sum").over(upto).cast("double"), F.sum("pos_count").over(upto))
    return daily.select(*keys, "day", "rows", mean.alias("running_avg"))


def mean_of_running(running: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: the mean over rows of each row's running daily mean.

    For days d with n_d rows and running mean r_d this is
    sum(n_d * r_d) / sum(n_d) over days where r_d is defined, computed from
    the daily pre-aggregate rather than from every row.
    """
    defined = F.col("running_avg").isNotNull()
    return running.groupBy(*keys).agg(
        F.try_divide(
            F.sum(F.when(defined, F.col("rows") * F.col("running_avg"))),
            F.sum(F.when(defined, F.col("rows"))).cast("double"),
        ).alias("avg_running")
    )


def running_avg_position(positions: DataFrame) -> DataFrame:
    """Cumulative mean position per (product, query) up to and including each day.

    Every row of a day shares one value (the dashboard's RANGE frame).
    """
    return running_means(daily_position_sums(positions), ["product", "query"])


def mean_of_running_avg(positions: DataFrame) -> DataFrame:
    """Per (product, query): the mean over rows of ``running_avg_position``."""
    return mean_of_running(running_avg_position(positions), ["product", "query"])


# ---- Reference SQL (DuckDB) stating what each aggregate returns ------------------------------

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM positions"

DISTINCT_DIMENSIONS_SQL = """
SELECT count(DISTINCT city) AS n_cities, count(DISTINCT query) AS n_queries FROM positions
"""

ATTACH_SCALARS_SQL = """
SELECT p.*, d.n_cities, d.n_queries
FROM positions AS p,
     (SELECT count(DISTINCT city) AS n_cities, count(DISTINCT query) AS n_queries FROM positions) AS d
"""

GROUPED_AVG_SQL = """
SELECT city, count(*) AS rows, avg(price) AS avg_price, avg(position) AS avg_position
FROM positions GROUP BY city
"""

GLOBAL_AVG_SQL = "SELECT avg(price) AS avg_price, avg(position) AS avg_position FROM positions"

GROUPED_MIN_SQL = """
SELECT date_trunc('hour', created_at) AS hour, min(price) AS min_price, min(position) AS min_position
FROM positions GROUP BY 1
"""

RUNNING_AVG_POSITION_SQL = """
WITH t AS (
  SELECT brand || ' ' || name AS product, query, CAST(created_at AS DATE) AS day, position FROM positions
), r AS (
  SELECT product, query, day,
         avg(position) OVER (PARTITION BY product, query ORDER BY day ASC NULLS LAST) AS running_avg
  FROM t
)
SELECT product, query, day, count(*) AS rows, any_value(running_avg) AS running_avg
FROM r GROUP BY 1, 2, 3
"""
