"""How listings and products develop over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions import day_of, product_label
from rankscope.operators.ordering import with_ordinal


def daily_rank_change(positions: DataFrame) -> DataFrame:
    """Per product, phrase, city and day: mean position and its change since the last earlier day with rows.

    A negative change is a rise in the results. Rows with a null in any of the
    columns used are left out. The window sees one row per day of a product.
    """
    rows = positions.select(
        product_label("brand", "name").alias("product"), "query", "city", day_of("created_at").alias("day"), "position"
    ).dropna()
    daily = rows.groupBy("product", "query", "city", "day").agg(F.avg("position").alias("avg_position"))
    days = Window.partitionBy("product", "query", "city").orderBy("day")
    return daily.select(
        "*",
        F.lag("day").over(days).alias("previous_day"),
        (F.col("avg_position") - F.lag("avg_position").over(days)).alias("change"),
    )


def listing_gaps(positions: DataFrame) -> DataFrame:
    """Stretches of runs in which a (city, phrase) listing has no rows although it had before and after.

    Runs are numbered over the whole table; a listing's gap is a jump in the
    numbers of the runs that it is present in.
    """
    runs = with_ordinal(positions.select("created_at").dropna().distinct(), F.col("created_at"), name="run")
    present = positions.select("city", "query", "created_at").dropna().distinct().join(runs, "created_at")
    in_order = Window.partitionBy("city", "query").orderBy("run")
    steps = present.select(
        "city",
        "query",
        F.lag("created_at").over(in_order).alias("last_seen"),
        F.col("created_at").alias("next_seen"),
        (F.col("run") - F.lag("run").over(in_order) - 1).cast("bigint").alias("missed_runs"),
    )
    return steps.where(F.col("missed_runs") > 0)


def brand_duels(positions: DataFrame) -> DataFrame:
    """Per phrase and pair of brands: the listings that show both, and how often each of the two stands higher.

    A listing is first reduced to the best place of each brand, and its pairs
    are counted before anything is shuffled by phrase.
    """
    rows = positions.select("created_at", "city", "query", "brand", "position").dropna()
    places = rows.groupBy("created_at", "city", "query", "brand").agg(F.min("position").alias("place"))
    shown = places.groupBy("created_at", "city", "query").agg(F.array_sort(F.collect_list(F.struct("brand", "place"))).alias("brands"))
    firsts = shown.select("query", "brands", F.posexplode("brands").alias("at", "a"))
    pairs = firsts.select("query", "a", F.explode(F.slice("brands", F.col("at") + 2, F.size("brands"))).alias("b"))
    return pairs.groupBy("query", F.col("a.brand").alias("brand_a"), F.col("b.brand").alias("brand_b")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("a.place") < F.col("b.place")).alias("a_above"),
        F.count_if(F.col("b.place") < F.col("a.place")).alias("b_above"),
    )


def rank_shifts(positions: DataFrame) -> DataFrame:
    """Per product, phrase and city: the day that best divides its positions into two levels, and both levels.

    The best day leaves the least squared distance from the two means, which is
    where the means explain most. With n rows that sum to S, of which m rows
    that sum to T come before the day, that is where (Tn - Sm)^2 / (m(n - m)) is largest.
    Whole numbers and remainders are compared, so equal days stay equal and
    the earliest wins. Groups whose means never differ are left out.
    """
    rows = positions.select(
        product_label("brand", "name").alias("product"), "query", "city", day_of("created_at").alias("day"), F.col("position").cast("long")
    ).dropna()
    group = ["product", "query", "city"]
    daily = rows.groupBy(*group, "day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("position").alias("total"), F.sum(F.col("position") * F.col("position")).alias("squares")
    )
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select(
        *group,
        "day",
        F.sum("rows").over(whole).alias("n"),
        F.sum("total").over(whole).alias("s"),
        F.sum("squares").over(whole).alias("q"),
        F.sum("rows").over(earlier).alias("m"),
        F.sum("total").over(earlier).alias("t"),
    ).where("m is not null and t * n != s * m")
    measured = split.selectExpr(
        "*",
        "cast(t * n - s * m as decimal(19,0)) * cast(t * n - s * m as decimal(19,0)) as gap",
        "cast(m * (n - m) as decimal(19,0)) as sides",
    )
    ranked = measured.selectExpr("*", "-(gap div sides) as level", "-cast(gap % sides as decimal(18,0)) / sides as rest")
    best = ranked.groupBy(*group).agg(F.min(F.struct("level", "rest", "day", "n", "s", "q", "m", "t", "gap", "sides")).alias("best"))
    return best.select(*group, "best.*").selectExpr(
        *group,
        "day as shift_day",
        "t / m as avg_before",
        "(s - t) / (n - m) as avg_after",
        "least(cast(gap as double) / cast(sides as double) / (cast(n as double) * q - cast(s as double) * s), 1.0D) as explained",
    )
